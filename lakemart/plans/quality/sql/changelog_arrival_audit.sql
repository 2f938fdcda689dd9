WITH logs AS (
    SELECT 'driver_changes' AS log_name, __table, id, __ts_ms, __file, __pos, dt, hour FROM driver_changes
    UNION ALL SELECT 'passenger_changes', __table, id, __ts_ms, __file, __pos, dt, hour FROM passenger_changes
    UNION ALL SELECT 'wallet_changes', __table, id, __ts_ms, __file, __pos, dt, hour FROM wallet_changes
),
records AS (SELECT *, dt::TIMESTAMP + to_hours(hour::INTEGER) AS landed, count(*) AS copies FROM logs GROUP BY ALL),
judged AS (
    SELECT *, date_diff('hour', make_timestamp(__ts_ms * 1000), landed) AS delay,
           min(landed) OVER (
               PARTITION BY log_name, __table, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC
           ) < landed AS overtaken
    FROM records
)
SELECT log_name, dt, sum(copies)::BIGINT AS row_count, count(*) AS record_count,
       count(*) FILTER (delay > 0) AS late_count, max(delay) AS max_delay_hours,
       count(*) FILTER (overtaken) AS overtaken_count
FROM judged
GROUP BY ALL
