WITH days AS (SELECT (DATE '2019-12-25' + range::INTEGER)::VARCHAR AS dt FROM range(14)),
states AS (
    SELECT days.dt, id AS passenger_id, language, country_code, __deleted
    FROM days JOIN passenger_changes log ON log.dt || log.hour <= days.dt || '22'
    QUALIFY row_number() OVER (PARTITION BY days.dt, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT passenger_id, states.language, take_order, avg_score, balance, city_id,
       make_timestamp(nullif(register_time, 0) * 1000000)::VARCHAR AS register_time,
       make_timestamp(nullif(login_time, 0) * 1000000)::VARCHAR AS login_time,
       coalesce(states.country_code, 'nal') AS country_code, dt
FROM states LEFT JOIN (SELECT DISTINCT * FROM passenger_snapshots) USING (passenger_id, dt)
WHERE __deleted = 'false'
