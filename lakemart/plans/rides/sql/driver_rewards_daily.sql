WITH days AS (SELECT (DATE '2019-12-25' + range::INTEGER)::VARCHAR AS dt FROM range(14)),
drivers AS (
    SELECT days.dt, id AS driver_id, city_id, __deleted
    FROM days JOIN driver_changes log ON log.dt || log.hour <= days.dt || '22'
    QUALIFY row_number() OVER (PARTITION BY days.dt, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
),
rewards AS (
    SELECT make_timestamp(create_time * 1000000)::DATE::VARCHAR AS dt, driver_id, sum(amount) AS amount
    FROM ride_payments
    WHERE kind = 'reward'
    GROUP BY ALL
)
SELECT dt, driver_id, city_id, amount::DECIMAL(28, 2) AS reward_amount
FROM drivers LEFT JOIN rewards USING (dt, driver_id)
WHERE __deleted = 'false'
