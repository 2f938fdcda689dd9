WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
),
arrears AS (
    SELECT order_id, true AS is_overdue, sum(due_capital_amount) AS principal
    FROM loan_repayments
    WHERE status = 2
    GROUP BY order_id
),
sales AS (
    SELECT strftime(entry_date, '%Y-%m') AS month_entry, user_id AS salesperson_id, count(*) AS loan_cnt,
           coalesce(sum(loan_amount), 0)::BIGINT AS funded_amount, count(is_overdue) AS overdue_loans,
           coalesce(sum(principal), 0)::BIGINT AS overdue_principal
    FROM applications LEFT JOIN arrears USING (order_id)
    WHERE order_status = 81 AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_entry,
       (row_number() OVER (PARTITION BY month_entry ORDER BY funded_amount DESC, salesperson_id))::INTEGER
           AS sales_rank,
       * EXCLUDE (month_entry)
FROM sales
QUALIFY sales_rank <= 20
