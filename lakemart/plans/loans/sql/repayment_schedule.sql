WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
),
instalments AS (
    SELECT *, unnest(generate_series(1, terms))::INTEGER AS current_period
    FROM applications
    WHERE order_status = 81 AND loan_amount >= 0 AND terms >= 1
)
SELECT order_id, current_period, borrower_id, (entry_date + to_months(current_period))::DATE AS due_date,
       if(current_period < terms, loan_amount // terms, loan_amount - (terms - 1) * (loan_amount // terms)) AS principal
FROM instalments
