WITH instalments AS (SELECT *, (DATE '2020-01-07' - repayment_time)::INTEGER AS age FROM loan_repayments)
SELECT order_id, count(*) AS instalment_cnt, max(age) AS matured_days,
       max(if(status = 2 AND age > 0, age, 0)) AS overdue_days,
       coalesce(sum(due_capital_amount) FILTER (status IS DISTINCT FROM 3), 0)::BIGINT AS outstanding_principal,
       coalesce(sum(due_capital_amount) FILTER (status = 2), 0)::BIGINT AS overdue_principal,
       min(if(status = 3, 1, 0)) AS is_settled, '2020-01-07' AS dt
FROM instalments
GROUP BY order_id
