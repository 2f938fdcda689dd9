WITH days AS (SELECT (DATE '2019-12-25' + range::INTEGER)::VARCHAR AS dt FROM range(14)),
dated AS (SELECT *, (dt::DATE + if(hour = '23', 1, 0))::VARCHAR AS day FROM wallet_changes),
newest AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY day, __table, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
),
logged AS (SELECT DISTINCT day AS dt, order_no FROM newest WHERE __deleted = 'false' AND order_no IS NOT NULL),
batch AS (SELECT DISTINCT dt, order_no FROM wallet_orders),
common AS (SELECT * FROM logged INTERSECT SELECT * FROM batch),
counts AS (
    SELECT dt, (SELECT count(*) FROM batch WHERE batch.dt = days.dt) AS batch_cnt,
           (SELECT count(*) FROM logged WHERE logged.dt = days.dt) AS log_cnt,
           (SELECT count(*) FROM common WHERE common.dt = days.dt) AS common_cnt
    FROM days
)
SELECT *, batch_cnt - log_cnt AS cnt_diff FROM counts
