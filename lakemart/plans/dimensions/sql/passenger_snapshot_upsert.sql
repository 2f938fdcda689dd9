WITH changes AS (
    SELECT id AS passenger_id, * REPLACE (
               if(register_time = 0, 0, register_time + 3600) AS register_time,
               if(login_time = 0, 0, login_time + 3600) AS login_time)
    FROM passenger_changes
    WHERE dt::DATE + if(hour = '23', 1, 0) = DATE '2020-01-07'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
),
today AS (
    SELECT DISTINCT * FROM passenger_snapshots WHERE dt = '2020-01-06' AND passenger_id NOT IN (SELECT id FROM changes)
    UNION ALL BY NAME
    SELECT * FROM changes WHERE __deleted = 'false'
)
SELECT passenger_id, take_order, avg_score, balance, city_id, inviter_id, language, register_time, login_time,
       updated_at, coalesce(country_code, 'nal') AS country_code, '2020-01-07' AS dt
FROM today
