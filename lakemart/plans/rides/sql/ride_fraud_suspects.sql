WITH rides AS (
    SELECT *, make_timestamp((create_time + 3600) * 1000000)::DATE AS order_date,
           nullif(arrive_time, 0) - nullif(pickup_time, 0) AS trip_seconds
    FROM ride_orders
    WHERE status IN (4, 5) AND city_id <> 999001 AND driver_id <> 1
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY order_date, passenger_id, driver_id) AS pair_rides,
           count(nullif(driver_id, 0)) OVER (PARTITION BY order_date, passenger_id) AS passenger_rides
    FROM rides
),
subsidies AS (
    SELECT order_id, sum(CASE kind WHEN 'reward' THEN amount WHEN 'fare' THEN coupon_amount END) AS subsidy
    FROM (SELECT DISTINCT * FROM ride_payments)
    GROUP BY order_id
),
judged AS (
    SELECT *, concat_ws(',',
        if(passenger_id IS NOT NULL AND driver_id <> 0 AND pair_rides >= 2 AND pair_rides * 2 > passenger_rides,
           'exclusive_pair', NULL),
        if(dt <> 'his' AND product_id <> 99
           AND order_id NOT IN (SELECT order_id FROM ride_events WHERE event_name = 'push'), 'not_dispatched', NULL),
        if(nullif(wait_time, 0) - nullif(take_time, 0) BETWEEN 0 AND 60, 'instant_pickup', NULL),
        if(distance BETWEEN 0 AND 1000, 'token_trip', NULL),
        if(trip_seconds >= 0 AND distance > trip_seconds * 35, 'impossible_speed', NULL),
        if(subsidy >= price, 'subsidy_covers_fare', NULL)) AS signs
    FROM counted JOIN subsidies USING (order_id)
    WHERE subsidy > 0
)
SELECT order_id, order_date, passenger_id, driver_id, city_id, price, subsidy::DECIMAL(28, 2) AS subsidy,
       len(string_split(signs, ','))::INTEGER AS sign_cnt, signs
FROM judged
WHERE contains(signs, ',')
