WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
),
recent AS (
    SELECT *, date_trunc('week', entry_date)::DATE AS week_start
    FROM applications
    WHERE entry_date BETWEEN DATE '2019-12-16' AND DATE '2020-01-12'
)
SELECT if(grouping(recent.terms) = 1, -10000, recent.terms) AS terms, week_start,
       week(week_start)::INTEGER AS week_of_entry,
       strftime(week_start, '%m%d') || '-' || strftime(week_start + 6, '%m%d') AS week_label,
       count(DISTINCT borrower_id) AS entry_cnt,
       count(DISTINCT borrower_id) FILTER (order_status NOT IN (10, 12, 13, 99)) AS pre_cnt,
       count(DISTINCT borrower_id) FILTER (order_status NOT IN (10, 11, 12, 13, 30, 32, 99)) AS review_cnt,
       count(DISTINCT borrower_id) FILTER (order_status = 81) AS loan_cnt,
       coalesce(sum(loan_amount) FILTER (order_status = 81), 0) * 2712 / 100000000 AS loan_amount_usd,
       'nal' AS country_code, '2020-01-07' AS dt
FROM recent
GROUP BY week_start, ROLLUP (recent.terms)
