WITH orders AS (
    SELECT *, make_timestamp((create_time + 3600) * 1000000)::DATE AS order_date,
           order_id IN (SELECT order_id FROM ride_events WHERE event_name = 'push') AS pushed,
           order_id IN (SELECT order_id FROM ride_events WHERE event_name = 'show') AS shown,
           order_id IN (SELECT order_id FROM ride_events WHERE event_name = 'click') AS clicked
    FROM ride_orders
    WHERE dt <> 'his' AND city_id <> 999001 AND driver_id <> 1
)
SELECT order_date, coalesce(city_id, -10000) AS city_id, count(*) AS order_cnt,
       count(*) FILTER (pushed) AS pushed_cnt, count(*) FILTER (shown) AS shown_cnt,
       count(*) FILTER (clicked) AS clicked_cnt, count(*) FILTER (take_time <> 0) AS accepted_cnt,
       coalesce(sum(take_time - create_time) FILTER (take_time <> 0), 0)::BIGINT AS take_seconds,
       count(*) FILTER (status IN (4, 5)) AS finished_cnt, count(*) FILTER (pay_status = 1) AS paid_cnt
FROM orders
GROUP BY order_date, ROLLUP (orders.city_id)
