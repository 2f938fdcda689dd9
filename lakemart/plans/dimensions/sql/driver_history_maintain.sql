WITH kept AS (
    SELECT *, (__deleted, serv_mode, is_bind, city_id) AS state
    FROM driver_changes
    QUALIFY row_number() OVER (PARTITION BY id, __ts_ms ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
),
turns AS (SELECT * FROM kept QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY __ts_ms)),
spans AS (SELECT *, lead(__ts_ms) OVER (PARTITION BY id ORDER BY __ts_ms) AS valid_to FROM turns)
SELECT id AS driver_id, __ts_ms AS valid_from, valid_to, serv_mode, is_bind, city_id
FROM spans
WHERE __deleted = 'false'
