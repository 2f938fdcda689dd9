WITH records AS (
    SELECT *, id AS passenger_id, __ts_ms AS valid_from,
           lead(__ts_ms) OVER (PARTITION BY id ORDER BY __ts_ms, __file, __pos::HUGEINT) AS valid_to
    FROM (SELECT DISTINCT * FROM passenger_changes)
),
versions AS (SELECT * FROM records WHERE __deleted = 'false' AND valid_to IS DISTINCT FROM valid_from),
moments AS (
    SELECT as_of, epoch_ms(try_cast(as_of AS TIMESTAMP)) AS ms
    FROM (VALUES ('2019-12-27 23:00:00'), ('2020-01-02 23:00:00'), ('current')) asked (as_of)
)
SELECT as_of, passenger_id, valid_from, valid_to, take_order, avg_score, balance, city_id
FROM moments
JOIN versions ON if(ms IS NULL, valid_to IS NULL, valid_from <= ms AND (valid_to IS NULL OR valid_to > ms))
