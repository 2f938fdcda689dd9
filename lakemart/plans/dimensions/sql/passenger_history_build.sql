WITH records AS (
    SELECT *, id AS passenger_id, __ts_ms AS valid_from,
           lead(__ts_ms) OVER (PARTITION BY id ORDER BY __ts_ms, __file, __pos::HUGEINT) AS valid_to
    FROM (SELECT DISTINCT * FROM passenger_changes)
),
versions AS (SELECT * FROM records WHERE __deleted = 'false' AND valid_to IS DISTINCT FROM valid_from)
SELECT passenger_id, valid_from, valid_to, take_order, avg_score, balance, city_id, register_time, login_time
FROM versions
