WITH counts AS (
    SELECT threshold_days, count(DISTINCT order_id) AS matured_cnt,
           count(DISTINCT order_id) FILTER (status = 2) AS overdue_cnt
    FROM (VALUES (0), (3), (7), (15), (30)) thresholds (threshold_days)
    LEFT JOIN loan_repayments ON DATE '2020-01-07' - repayment_time > threshold_days
    GROUP BY threshold_days
)
SELECT *, coalesce((round(overdue_cnt * 10000 / nullif(matured_cnt, 0)) / 100)::VARCHAR || '%', '') AS rate FROM counts
