WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
)
SELECT terms, borrower_id, entry_date AS date_entry, max(if(order_status = 81, 1, 0))::BIGINT AS loan_count,
       sum(if(order_status = 81, loan_amount, 0)) * 2712 / 100000000 AS loan_amount_usd,
       'nal' AS country_code, '2020-01-07' AS dt
FROM applications
GROUP BY terms, borrower_id, entry_date
