WITH risk AS (
    SELECT order_id, sum(due_capital_amount) FILTER (status IS DISTINCT FROM 3) AS outstanding,
           sum(due_capital_amount) FILTER (status = 2) AS overdue,
           bool_or(repayment_time < DATE '2020-01-07') AS matured,
           bool_or(repayment_time < DATE '2020-01-07' AND status = 2) AS late
    FROM loan_repayments GROUP BY order_id
),
orders AS (
    SELECT strftime(create_time + INTERVAL 1 HOUR, '%Y-%m') AS month, *
    FROM loan_orders o LEFT JOIN risk ON o.order_id = risk.order_id AND order_status = 81
    WHERE business = 'phone' AND create_time IS NOT NULL
),
cells AS (
    SELECT if(grouping(month) = 1, 'TOTAL', month) AS month_entry, if(grouping(terms) = 1, -10000, terms) AS terms,
           count(DISTINCT borrower_id) AS applicants, count(*) FILTER (order_status = 81) AS contract_cnt,
           (coalesce(sum(loan_amount) FILTER (order_status = 81), 0) * 0.00002712)::DOUBLE AS amount_usd,
           coalesce(sum(outstanding), 0)::BIGINT AS outstanding_principal,
           coalesce(sum(overdue), 0)::BIGINT AS overdue_principal,
           count(*) FILTER (matured) AS matured_cnt, count(*) FILTER (late) AS overdue_cnt
    FROM orders GROUP BY CUBE (month, orders.terms) HAVING count(*) > 0
)
SELECT *, overdue_cnt / nullif(matured_cnt, 0) AS cpd_rate,
       overdue_principal / nullif(outstanding_principal, 0) AS amount_rate
FROM cells
