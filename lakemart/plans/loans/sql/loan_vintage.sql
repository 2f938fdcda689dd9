WITH contracts AS (
    SELECT order_id, strftime(min(repayment_time) - INTERVAL 1 MONTH, '%Y-%m') AS vintage_month
    FROM loan_repayments
    WHERE current_period = 1
    GROUP BY order_id
),
instalments AS (
    SELECT *, coalesce(due_capital_amount, 0) AS due, repayment_time < DATE '2020-01-07' AS matured
    FROM loan_repayments JOIN contracts USING (order_id)
),
sums AS (
    SELECT vintage_month, current_period, count(DISTINCT order_id) AS contract_cnt,
           count(DISTINCT order_id) FILTER (status = 2) AS overdue_cnt, sum(due)::BIGINT AS principal,
           sum(if(matured, due, 0))::BIGINT AS matured_principal,
           sum(if(matured AND status = 2, due, 0))::BIGINT AS overdue_principal
    FROM instalments
    GROUP BY ALL
)
SELECT *, overdue_principal / nullif(matured_principal, 0) AS overdue_rate FROM sums
