WITH days AS (SELECT dt, count(DISTINCT passenger_id) AS source_rows FROM passenger_snapshots GROUP BY dt),
states AS (
    SELECT days.dt, __deleted
    FROM days JOIN passenger_changes log ON log.dt <= days.dt
    QUALIFY row_number() OVER (PARTITION BY days.dt, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT dt, source_rows, count(*) FILTER (__deleted = 'false') AS live_keys,
       count(*) FILTER (__deleted <> 'false') AS deleted_keys,
       count(*) FILTER (__deleted = 'false') - source_rows AS difference
FROM days LEFT JOIN states USING (dt)
GROUP BY dt, source_rows
