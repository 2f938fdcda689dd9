WITH sums AS (
    SELECT coalesce(sum(due_capital_amount), 0)::BIGINT AS outstanding_principal,
           coalesce(sum(due_capital_amount) FILTER (status = 2), 0)::BIGINT AS overdue_principal,
           count(DISTINCT order_id) AS open_contracts,
           count(DISTINCT order_id) FILTER (status = 2) AS overdue_contracts
    FROM loan_repayments
    WHERE status IS DISTINCT FROM 3
)
SELECT *, overdue_contracts / nullif(open_contracts, 0) AS count_rate,
       overdue_principal / nullif(outstanding_principal, 0) AS amount_rate
FROM sums
