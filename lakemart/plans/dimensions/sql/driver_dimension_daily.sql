WITH days AS (SELECT (DATE '2019-12-25' + range::INTEGER)::VARCHAR AS dt FROM range(14)),
states AS (
    SELECT days.dt, log.* EXCLUDE (dt)
    FROM days JOIN driver_changes log ON log.dt || log.hour <= days.dt || '22'
    QUALIFY row_number() OVER (PARTITION BY days.dt, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT id AS driver_id, serv_mode, order_rate, is_bind, city_id,
       make_timestamp((nullif(register_time, 0) + 3600) * 1000000)::VARCHAR AS register_time,
       make_timestamp((nullif(login_time, 0) + 3600) * 1000000)::VARCHAR AS login_time,
       coalesce(country_code, 'nal') AS country_code, dt
FROM states
WHERE __deleted = 'false'
