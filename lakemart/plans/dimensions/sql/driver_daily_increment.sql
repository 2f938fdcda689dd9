WITH dated AS (SELECT *, dt::DATE + if(hour = '23', 1, 0) AS day FROM driver_changes),
changes AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT id, serv_mode, serv_status, order_rate, is_bind, city_id, __ts_ms AS changed_ms, day::VARCHAR AS dt
FROM changes
WHERE __deleted = 'false'
