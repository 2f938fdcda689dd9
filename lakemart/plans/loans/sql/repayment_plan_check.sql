WITH loans AS (SELECT *, true AS has_loan FROM loan_orders WHERE business = 'phone' AND order_status = 81),
plans AS (
    SELECT order_id, list(current_period::BIGINT ORDER BY current_period) AS periods,
           coalesce(sum(due_capital_amount), 0) AS principal
    FROM loan_repayments
    GROUP BY order_id
),
checked AS (
    SELECT order_id,
           unnest(CASE WHEN periods IS NULL THEN ['no_plan'] WHEN has_loan IS NULL THEN ['no_loan'] ELSE [
               if(periods = generate_series(1, terms), NULL, 'wrong_periods'),
               if(principal = loan_amount, NULL, 'wrong_principal')] END) AS finding,
           terms, loan_amount, coalesce(len(periods), 0) AS plan_rows, coalesce(principal, 0)::BIGINT AS plan_principal
    FROM loans FULL JOIN plans USING (order_id)
)
SELECT * FROM checked WHERE finding IS NOT NULL
