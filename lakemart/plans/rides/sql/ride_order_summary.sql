WITH orders AS (FROM ride_orders WHERE make_timestamp((create_time + 3600) * 1000000)::DATE::VARCHAR = dt),
dispatch AS (
    SELECT order_id, nullif(count(*) FILTER (event_name = 'push'), 0) AS push_cnt,
           nullif(count(*) FILTER (event_name = 'show'), 0) AS show_cnt,
           nullif(count(*) FILTER (event_name = 'click'), 0) AS click_cnt,
           bool_or(own_offer) AS in_push, min(distance) FILTER (own_offer) AS nearest
    FROM (
        SELECT e.*, event_name = 'push' AND e.driver_id = o.driver_id AND status IN (4, 5) AND product_id != 99 AS own_offer
        FROM ride_events e JOIN orders o USING (order_id, dt))
    GROUP BY order_id
),
fares AS (
    SELECT order_id, sum(amount)::DECIMAL(28, 2) AS pay_amount, sum(coupon_amount)::DECIMAL(28, 2) AS coupon_amount
    FROM (SELECT DISTINCT * FROM ride_payments WHERE kind = 'fare') GROUP BY order_id
)
SELECT order_id, city_id, product_id, driver_id, passenger_id, status, price, if(take_time != 0, 1, 0) AS is_request,
       if(status IN (4, 5), 1, 0) AS is_finish, nullif(take_time, 0) - create_time AS take_order_dur,
       nullif(arrive_time, 0) - nullif(pickup_time, 0) AS billing_order_dur, push_cnt, show_cnt, click_cnt,
       if(in_push, 1, 0) AS is_td_finish_inpush, nearest AS finish_order_distance_inpush,
       distance AS order_onride_distance, pay_amount, coupon_amount, coalesce(country_code, 'nal') AS country_code, dt
FROM orders LEFT JOIN dispatch USING (order_id) LEFT JOIN fares USING (order_id)
