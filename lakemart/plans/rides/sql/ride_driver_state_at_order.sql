WITH states AS (
    SELECT *, __deleted = 'false' AS live
    FROM driver_changes
    QUALIFY row_number() OVER (PARTITION BY id, __ts_ms ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT o.order_id, o.driver_id, o.create_time,
       CASE WHEN live THEN 'live' WHEN NOT live THEN 'deleted' ELSE 'unknown' END AS driver_state,
       if(live, serv_mode, NULL) AS serv_mode, if(live, serv_status, NULL) AS serv_status,
       if(live, order_rate, NULL) AS order_rate, if(live, is_bind, NULL) AS is_bind,
       if(live, __ts_ms, NULL) AS changed_ms
FROM ride_orders o
ASOF LEFT JOIN states s ON s.id = o.driver_id AND o.create_time * 1000 >= s.__ts_ms
