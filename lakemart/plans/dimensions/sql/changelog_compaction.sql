SELECT * REPLACE ('2020-01-07' AS dt, '22' AS hour)
FROM passenger_changes log
WHERE log.dt || ' ' || log.hour <= '2020-01-07 22'
QUALIFY row_number() OVER (PARTITION BY __table, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
