WITH hours AS (SELECT TIMESTAMP '2019-12-24 23:00:00' + to_hours(range) AS run FROM range(336)),
parsed AS (
    SELECT order_no,
           try_strptime(create_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ']) AS created,
           try_strptime(update_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ']) AS updated
    FROM wallet_orders
),
batch AS (
    SELECT date_trunc('hour', created) AS run, count(DISTINCT order_no) AS created_cnt,
           count(DISTINCT order_no) FILTER (date_trunc('hour', updated) = date_trunc('hour', created)) AS detail_cnt
    FROM parsed
    GROUP BY 1
),
newest AS (
    SELECT *
    FROM hours JOIN wallet_changes ON dt::TIMESTAMP + to_hours(hour::INTEGER) BETWEEN run AND run + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY run, __table, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
),
ledger AS (
    SELECT run, count(*) AS live_cnt,
           count(DISTINCT order_no) FILTER (date_trunc('hour', make_timestamp(create_time * 1000)) = run) AS log_cnt
    FROM newest
    WHERE __deleted = 'false'
    GROUP BY run
)
SELECT strftime(run, '%Y-%m-%d') AS dt, strftime(run, '%H') AS hour, coalesce(created_cnt, 0) AS created_cnt,
       coalesce(detail_cnt, 0) AS detail_cnt, coalesce(live_cnt, 0) AS live_cnt, coalesce(log_cnt, 0) AS log_cnt,
       coalesce(detail_cnt, 0) - coalesce(log_cnt, 0) AS cnt_diff
FROM hours LEFT JOIN batch USING (run) LEFT JOIN ledger USING (run)
