WITH orders AS (
    SELECT *, strftime(make_timestamp((create_time + 3600) * 1000000)::DATE, '%Y-%m') AS order_month
    FROM ride_orders
    WHERE city_id <> 999001 AND driver_id <> 1
)
SELECT order_month, coalesce(city_id, -10000) AS city_id, count(*) AS order_cnt,
       count(DISTINCT passenger_id) AS ord_users,
       count(DISTINCT passenger_id) FILTER (status IN (4, 5)) AS finished_users
FROM orders
GROUP BY order_month, ROLLUP (orders.city_id)
