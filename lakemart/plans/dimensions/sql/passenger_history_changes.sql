WITH records AS (
    SELECT *, id AS passenger_id, __ts_ms AS valid_from,
           lead(__ts_ms) OVER (PARTITION BY id ORDER BY __ts_ms, __file, __pos::HUGEINT) AS valid_to
    FROM (SELECT DISTINCT * FROM passenger_changes)
),
versions AS (SELECT * FROM records WHERE __deleted = 'false' AND valid_to IS DISTINCT FROM valid_from),
dated AS (SELECT *, make_timestamp((valid_from + 3600000) * 1000)::DATE AS day FROM versions)
SELECT day::VARCHAR AS dt, passenger_id,
       if(register_time <> 0 AND make_timestamp((register_time + 3600) * 1000000)::DATE = day, 'new', 'updated')
           AS change_type,
       count(*) OVER (PARTITION BY day, passenger_id) AS version_cnt,
       valid_from, take_order, avg_score, balance, city_id
FROM dated
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY day, passenger_id)
