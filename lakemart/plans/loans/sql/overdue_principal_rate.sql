WITH matured AS (
    SELECT *, unnest([strftime(repayment_time, '%Y-%m'), 'TOTAL']) AS due_month
    FROM loan_repayments
    WHERE repayment_time < DATE '2020-01-07'
),
sums AS (
    SELECT due_month, sum(due_capital_amount)::BIGINT AS matured_principal,
           (sum(due_capital_amount) FILTER (status = 2))::BIGINT AS overdue_principal
    FROM matured
    GROUP BY due_month
)
SELECT *, (round(overdue_principal * 10000 / nullif(matured_principal, 0)) / 100)::VARCHAR || '%' AS rate FROM sums
