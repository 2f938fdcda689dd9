WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
),
periods AS (
    SELECT *, unnest([strftime(entry_date, '%Y-%m-%d'), 'TOTAL']) AS period
    FROM applications WHERE strftime(entry_date, '%Y-%m') = '2020-01'
),
sums AS (
    SELECT period, scope, count(DISTINCT borrower_id) AS applicants,
           count(DISTINCT (borrower_id, entry_date, terms)) FILTER (order_status = 81) AS loans,
           sum(if(order_status = 81, loan_amount, 0)) * 2712 AS scaled_usd
    FROM (SELECT *, unnest(['all', terms::VARCHAR]) AS scope FROM periods)
    GROUP BY ALL
),
cells AS (
    SELECT *, (round(loans * 10000 / nullif(applicants, 0)) / 100)::VARCHAR || '%' AS rate,
           (round(scaled_usd / 1000000) / 100)::DECIMAL(18, 2) AS amount_usd,
           (round(scaled_usd / nullif(loans * 1000000, 0)) / 100)::DECIMAL(18, 2) AS average_usd
    FROM sums
)
SELECT a.period AS date_entry, a.applicants, a.loans, a.rate, a.amount_usd, a.average_usd,
       coalesce(t3.applicants, 0) AS applicants_3, t3.loans AS loans_3, t3.rate AS rate_3,
       t3.amount_usd AS amount_usd_3, t3.average_usd AS average_usd_3,
       coalesce(t6.applicants, 0) AS applicants_6, t6.loans AS loans_6, t6.rate AS rate_6,
       t6.amount_usd AS amount_usd_6, t6.average_usd AS average_usd_6
FROM cells a
LEFT JOIN cells t3 ON t3.period = a.period AND t3.scope = '3'
LEFT JOIN cells t6 ON t6.period = a.period AND t6.scope = '6'
WHERE a.scope = 'all'
