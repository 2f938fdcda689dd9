WITH orders AS (SELECT *, make_timestamp((create_time + 3600) * 1000000)::DATE AS day FROM ride_orders),
periods AS (
    SELECT 'week' AS grain, date_trunc('week', day)::DATE AS period_start, * FROM orders
    UNION ALL
    SELECT 'month', date_trunc('month', day)::DATE, * FROM orders
),
sums AS (
    SELECT grain, period_start, product_id, count(*) AS order_cnt, count(*) FILTER (status IN (4, 5)) AS finished_cnt,
           coalesce(sum(price) FILTER (status IN (4, 5)), 0)::DECIMAL(28, 2) AS gmv
    FROM periods
    GROUP BY ALL
)
SELECT *, finished_cnt / order_cnt AS finish_rate, gmv::DOUBLE / nullif(finished_cnt, 0) AS average_price FROM sums
