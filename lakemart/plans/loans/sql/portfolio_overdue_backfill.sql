WITH days AS (SELECT DATE '2019-10-10' + range::INTEGER AS day FROM range(90)),
instalments AS (
    SELECT order_id, due_capital_amount, repayment_time, (create_time + INTERVAL 1 HOUR)::DATE AS booked,
           coalesce(real_repayment_time, if(status = 3, repayment_time, DATE 'infinity')) AS paid
    FROM loan_repayments JOIN loan_orders USING (order_id)
)
SELECT day AS report_date, coalesce(sum(due_capital_amount), 0)::BIGINT AS outstanding_principal,
       coalesce(sum(due_capital_amount) FILTER (repayment_time < day), 0)::BIGINT AS overdue_principal,
       count(DISTINCT order_id) AS open_contracts,
       count(DISTINCT order_id) FILTER (repayment_time < day) AS overdue_contracts
FROM days LEFT JOIN instalments ON booked <= day AND paid > day
GROUP BY day
