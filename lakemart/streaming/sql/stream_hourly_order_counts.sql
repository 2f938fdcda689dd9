WITH records AS (
    SELECT order_no, date_trunc('hour', make_timestamp(create_time * 1000)) AS hour_start,
           dt::TIMESTAMP + to_hours(hour::INTEGER) AS landed, make_timestamp(__ts_ms * 1000) AS changed
    FROM wallet_changes
    WHERE __deleted = 'false' AND order_no IS NOT NULL AND create_time <> 0
),
counts AS (
    SELECT hour_start, count(DISTINCT order_no) AS order_cnt,
           count(DISTINCT order_no) FILTER (
               landed IN (hour_start, hour_start + INTERVAL 1 HOUR) AND changed < hour_start + INTERVAL 80 MINUTE
           ) AS on_time_cnt
    FROM records
    GROUP BY hour_start
)
SELECT *, order_cnt - on_time_cnt AS late_cnt FROM counts
