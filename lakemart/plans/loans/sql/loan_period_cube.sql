WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
),
labelled AS (
    SELECT *, entry_date::VARCHAR AS date_entry, strftime(entry_date, '%Y-%m') AS month_entry,
           date_trunc('week', entry_date)::DATE || '_' || (date_trunc('week', entry_date)::DATE + 6) AS week_entry
    FROM applications
)
SELECT grouping(terms)::INTEGER AS all_terms, terms, date_entry, week_entry, month_entry,
       count(DISTINCT borrower_id) AS entry_cnt,
       count(DISTINCT borrower_id) FILTER (order_status = 81) AS loan_count,
       (round(sum(if(order_status = 81, loan_amount, 0)) * 2712 / 1000000) / 100)::DECIMAL(18, 2) AS loan_amount_usd,
       'nal' AS country_code, '2020-01-07' AS dt
FROM labelled
GROUP BY GROUPING SETS (date_entry, week_entry, month_entry), ROLLUP (terms)
