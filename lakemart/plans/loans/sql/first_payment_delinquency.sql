WITH firsts AS (
    SELECT *, DATE '2020-01-07' - repayment_time AS age
    FROM loan_repayments
    WHERE current_period = 1
    QUALIFY id = min(id) OVER (PARTITION BY order_id)
),
delays AS (
    SELECT strftime(repayment_time - INTERVAL 1 MONTH, '%Y-%m') AS vintage_month, age,
           CASE status WHEN 2 THEN age WHEN 3 THEN real_repayment_time - repayment_time END AS delay,
           unnest([0, 3, 7, 15, 30]) AS threshold_days
    FROM firsts
),
counts AS (
    SELECT vintage_month, threshold_days, count(*) FILTER (age > threshold_days) AS matured_cnt,
           count(*) FILTER (age > threshold_days AND delay > threshold_days) AS late_cnt
    FROM delays
    GROUP BY ALL
)
SELECT *, late_cnt / nullif(matured_cnt, 0) AS late_rate FROM counts
