WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
),
sums AS (
    SELECT date_trunc('week', entry_date)::DATE AS week_start, terms, count(DISTINCT borrower_id) AS entry_cnt,
           count(DISTINCT borrower_id) FILTER (order_status = 81) AS loan_cnt,
           coalesce(sum(loan_amount) FILTER (order_status = 81), 0) * 2712 AS scaled_usd
    FROM applications
    GROUP BY ALL
),
cells AS (
    SELECT *, format('{:,}', round(scaled_usd / 100000000)::BIGINT) AS amount_usd,
           format('{:,}', round(scaled_usd / nullif(loan_cnt * 100000000, 0))::BIGINT) AS average_usd,
           (round(loan_cnt * 10000 / nullif(entry_cnt, 0)) / 100)::VARCHAR || '%' AS rate
    FROM sums
)
SELECT weeks.week_start,
       t3.entry_cnt AS entry_cnt_3, t3.loan_cnt AS loan_cnt_3, t3.amount_usd AS amount_usd_3,
       t3.average_usd AS average_usd_3, t3.rate AS rate_3,
       t6.entry_cnt AS entry_cnt_6, t6.loan_cnt AS loan_cnt_6, t6.amount_usd AS amount_usd_6,
       t6.average_usd AS average_usd_6, t6.rate AS rate_6,
       t8.entry_cnt AS entry_cnt_8, t8.loan_cnt AS loan_cnt_8, t8.amount_usd AS amount_usd_8,
       t8.average_usd AS average_usd_8, t8.rate AS rate_8
FROM (SELECT DISTINCT week_start FROM cells) weeks
LEFT JOIN cells t3 ON t3.week_start = weeks.week_start AND t3.terms = 3
LEFT JOIN cells t6 ON t6.week_start = weeks.week_start AND t6.terms = 6
LEFT JOIN cells t8 ON t8.week_start = weeks.week_start AND t8.terms = 8
