WITH yesterday AS (SELECT DISTINCT * FROM passenger_snapshots WHERE dt = '2020-01-06'),
changes AS (
    SELECT id AS passenger_id, * REPLACE (register_time + 3600 AS register_time, login_time + 3600 AS login_time)
    FROM passenger_changes
    WHERE dt::DATE + if(hour = '23', 1, 0) = DATE '2020-01-07'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
),
layers AS (
    SELECT 0 AS layer, * FROM yesterday
    UNION ALL BY NAME
    SELECT 1 AS layer, * FROM changes WHERE __deleted = 'false'
)
-- arg_max passes over null values, so a null in the upper layer lets the lower one show.
SELECT passenger_id, arg_max(take_order, layer) AS take_order, arg_max(avg_score, layer) AS avg_score,
       arg_max(balance, layer) AS balance, arg_max(city_id, layer) AS city_id,
       arg_max(inviter_id, layer) AS inviter_id, arg_max(language, layer) AS language,
       arg_max(register_time, layer) AS register_time, arg_max(login_time, layer) AS login_time,
       arg_max(updated_at, layer) AS updated_at, 'nal' AS country_code, '2020-01-07' AS dt
FROM layers
GROUP BY passenger_id
