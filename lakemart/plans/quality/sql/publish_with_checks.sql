WITH offered AS (
    SELECT coalesce(country_code, 'nal') AS country_code, dt, passenger_id FROM passenger_snapshots
    UNION ALL
    SELECT unnest(['NG', 'GH', 'nal']), (DATE '2019-12-25' + range::INTEGER)::VARCHAR, NULL FROM range(15)
),
counts AS (
    SELECT country_code, dt, count(passenger_id) AS row_count,
           count(passenger_id) - count(DISTINCT passenger_id) AS duplicate_count
    FROM offered
    GROUP BY ALL
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN duplicate_count > 0 THEN 'refused' ELSE 'published' END AS outcome,
       if(duplicate_count = 0, row_count, 0) AS published_rows
FROM counts
