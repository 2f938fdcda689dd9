WITH days AS (SELECT DATE '2019-12-24' + range::INTEGER AS day FROM range(15)),
dated AS (
    SELECT *, dt::DATE + if(hour = '23', 1, 0) AS landed,
           (try_strptime(updated_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ'])
            + INTERVAL 1 HOUR)::VARCHAR AS updated
    FROM driver_changes
),
changes AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY landed, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
-- arg_max passes over null values, so each column is its latest value that is not null.
SELECT id AS driver_id, arg_max(serv_mode, landed) AS serv_mode, arg_max(order_rate, landed) AS order_rate,
       arg_max(is_bind, landed) AS is_bind, arg_max(city_id, landed) AS city_id,
       arg_max(language, landed) AS language, arg_max(updated, landed) AS updated_at,
       'nal' AS country_code, day::VARCHAR AS dt
FROM days JOIN changes ON landed BETWEEN DATE '2019-12-24' AND day
WHERE __deleted = 'false'
GROUP BY id, day
