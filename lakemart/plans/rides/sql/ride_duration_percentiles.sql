WITH durations AS (
    SELECT city_id, product_id, unnest(['accept', 'pickup', 'trip']) AS stage,
           unnest([nullif(take_time, 0) - nullif(create_time, 0),
                   nullif(wait_time, 0) - nullif(take_time, 0),
                   nullif(arrive_time, 0) - nullif(pickup_time, 0)]) AS duration
    FROM ride_orders
    WHERE city_id <> 999001 AND driver_id <> 1
)
SELECT city_id, product_id, stage, count(*) AS duration_cnt, quantile_disc(duration, 0.5) AS p50,
       quantile_disc(duration, 0.9) AS p90, quantile_disc(duration, 0.99) AS p99
FROM durations
WHERE duration >= 0
GROUP BY ALL
