WITH states AS (
    SELECT DISTINCT order_no, dt,
           if(upper(trim(country_code, ' ')) IN ('NG', 'GH'), upper(trim(country_code, ' ')), 'nal') AS country,
           try_strptime(create_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ']) AS created,
           try_strptime(update_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ']) AS updated
    FROM wallet_orders
),
zoned AS (SELECT *, to_hours(if(country = 'GH', 0, 1)) AS ahead FROM states)
SELECT order_no, dt, country AS country_code, if(country = 'GH', 'Africa/Accra', 'Africa/Lagos') AS zone_name,
       (created + ahead)::VARCHAR AS local_create_time, (updated + ahead)::VARCHAR AS local_update_time,
       (created + ahead)::DATE AS business_date
FROM zoned
