WITH runs AS (SELECT '2020-01-07' AS run_dt, lpad(range::VARCHAR, 2, '0') AS run_hour FROM range(24)),
states AS (
    SELECT *
    FROM runs JOIN driver_changes ON dt || hour <= run_dt || run_hour
    QUALIFY row_number() OVER (PARTITION BY run_hour, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT id, serv_mode, serv_status, order_rate, is_bind, language,
       if(register_time = 0, 0, register_time + 3600) AS register_time,
       if(login_time = 0, 0, login_time + 3600) AS login_time,
       if(first_bind_time = 0, 0, first_bind_time + 3600) AS first_bind_time,
       if(end_service_time = 0, 0, end_service_time + 3600) AS end_service_time,
       if(last_online_time = 0, 0, last_online_time + 3600) AS last_online_time,
       if(last_offline_time = 0, 0, last_offline_time + 3600) AS last_offline_time,
       (try_strptime(updated_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ'])
        + INTERVAL 1 HOUR)::VARCHAR AS updated_time,
       'nal' AS country_code, run_dt AS dt, run_hour AS hour
FROM states
WHERE __deleted = 'false'
