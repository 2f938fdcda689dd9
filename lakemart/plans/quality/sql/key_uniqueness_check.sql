WITH per_key AS (
    SELECT 'ride_orders' AS table_name, count(*) AS copies, count(DISTINCT t) AS variants
    FROM ride_orders t GROUP BY order_id
    UNION ALL
    SELECT 'passenger_snapshots', count(*), count(DISTINCT t) FROM passenger_snapshots t GROUP BY passenger_id, dt
    UNION ALL
    SELECT 'wallet_orders', count(*), count(DISTINCT t) FROM wallet_orders t GROUP BY order_no
    UNION ALL
    SELECT 'loan_repayments', count(*), count(DISTINCT t) FROM loan_repayments t GROUP BY order_id, current_period
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS key_count,
       coalesce(sum(copies - 1), 0)::BIGINT AS excess_rows, count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (variants > 1) AS conflicting_keys, count(*) FILTER (copies > 1) = 0 AS passed
FROM (VALUES ('ride_orders'), ('passenger_snapshots'), ('wallet_orders'), ('loan_repayments')) checked (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
