WITH states AS (
    SELECT *
    FROM passenger_changes
    WHERE dt || ' ' || hour <= '2020-01-07 01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT id, take_order, avg_score, balance, city_id, inviter_id, language,
       (try_strptime(updated_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ'])
        + INTERVAL 1 HOUR)::VARCHAR AS updated_at,
       'nal' AS country_code, '2020-01-07' AS dt, '01' AS hour
FROM states
WHERE __deleted = 'false'
