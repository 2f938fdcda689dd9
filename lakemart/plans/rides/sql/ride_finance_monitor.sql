WITH orders AS (SELECT * FROM ride_orders WHERE city_id <> 99901 AND product_id <> 99),
entries AS (
    SELECT create_time, city_id, 'order' AS kind, price AS amount, NULL AS coupon FROM orders WHERE status IN (4, 5)
    UNION ALL
    SELECT p.create_time, city_id, kind, amount, coupon_amount
    FROM (SELECT DISTINCT * FROM ride_payments) p JOIN orders USING (order_id)
    WHERE kind IN ('fare', 'reward') AND p.create_time <> 0
)
SELECT make_timestamp((create_time + 3600) * 1000000)::DATE::VARCHAR AS dt, city_id,
       count(*) FILTER (kind = 'order') AS finished_cnt,
       coalesce(sum(amount) FILTER (kind = 'order'), 0)::DECIMAL(28, 2) AS gmv,
       coalesce(sum(amount) FILTER (kind = 'fare'), 0)::DECIMAL(28, 2) AS fare_amount,
       coalesce(sum(coupon) FILTER (kind = 'fare'), 0)::DECIMAL(28, 2) AS coupon_amount,
       coalesce(sum(amount) FILTER (kind = 'reward'), 0)::DECIMAL(28, 2) AS reward_amount
FROM entries
GROUP BY ALL
