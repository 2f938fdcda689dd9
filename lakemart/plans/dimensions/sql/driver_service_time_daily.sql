WITH days AS (
    SELECT day, epoch_ms(day::TIMESTAMP) - 3600000 AS day_start
    FROM (SELECT DATE '2019-12-25' + range::INTEGER AS day FROM range(14))
),
spans AS (
    SELECT *, lead(__ts_ms) OVER (PARTITION BY id ORDER BY __ts_ms, __file, __pos::HUGEINT) AS ends
    FROM (SELECT DISTINCT * FROM driver_changes)
),
pieces AS (
    SELECT id, day, serv_status, least(ends, day_start + 86400000) - greatest(__ts_ms, day_start) AS ms
    FROM spans JOIN days ON __ts_ms < day_start + 86400000
    WHERE __deleted = 'false' AND serv_mode IN (1, 99)
)
SELECT id AS driver_id, day AS service_date, sum(ms)::BIGINT AS service_ms,
       sum(if(serv_status BETWEEN 1 AND 5, ms, 0))::BIGINT AS busy_ms
FROM pieces
WHERE ms > 0
GROUP BY ALL
