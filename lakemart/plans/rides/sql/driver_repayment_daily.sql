WITH RECURSIVE days AS (SELECT (DATE '2019-12-25' + range::INTEGER)::VARCHAR AS dt FROM range(14)),
drivers AS (
    SELECT days.dt::DATE AS day, id AS driver_id, city_id, __deleted = 'false' AND is_bind = 1 AS bound,
           make_timestamp((nullif(first_bind_time, 0) + 3600) * 1000000)::DATE AS bound_on,
           make_timestamp((nullif(end_service_time, 0) + 3600) * 1000000)::DATE AS ends_on
    FROM days JOIN driver_changes log ON log.dt || log.hour <= days.dt || '22'
    QUALIFY row_number() OVER (PARTITION BY days.dt, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
),
earned AS (
    SELECT make_timestamp((create_time + 3600) * 1000000)::DATE AS day, driver_id,
           sum(coalesce(amount, 0) + coalesce(coupon_amount, 0)) AS amount
    FROM (SELECT DISTINCT * FROM ride_payments WHERE kind IN ('fare', 'reward'))
    GROUP BY ALL
),
dues AS (
    SELECT day, driver_id, city_id,
           if(bound AND (ends_on IS NULL OR day <= ends_on), 300, 0) AS fee_due,
           if(bound AND day - bound_on BETWEEN 1 AND 180, 100, 0) AS phone_due,
           coalesce(amount, 0) AS earnings,
           round(greatest(coalesce(amount, 0), 0) * 0.5, 2) AS available
    FROM drivers LEFT JOIN earned USING (day, driver_id)
),
openings AS (
    SELECT min(day) AS day, driver_id, 0::DECIMAL(28, 2) AS opening FROM dues GROUP BY driver_id
    UNION ALL
    SELECT day + 1, driver_id, greatest(opening + fee_due + phone_due - available, 0)
    FROM openings JOIN dues USING (day, driver_id)
)
SELECT day::VARCHAR AS dt, driver_id, city_id, opening AS opening_arrears, fee_due::DECIMAL(28, 2) AS fee_due,
       phone_due::DECIMAL(28, 2) AS phone_due, earnings::DECIMAL(28, 2) AS earnings,
       least(opening + fee_due + phone_due, available)::DECIMAL(28, 2) AS repaid,
       greatest(opening + fee_due + phone_due - available, 0)::DECIMAL(28, 2) AS arrears
FROM openings JOIN dues USING (day, driver_id)
WHERE opening + fee_due + phone_due > 0
