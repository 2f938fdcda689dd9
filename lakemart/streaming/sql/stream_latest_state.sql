WITH newest AS (
    SELECT * FROM driver_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT id, serv_mode, serv_status, order_rate, is_bind, city_id, language,
       if(register_time = 0, 0, register_time + 3600) AS register_time,
       if(login_time = 0, 0, login_time + 3600) AS login_time, __ts_ms AS changed_ms
FROM newest
WHERE __deleted = 'false'
