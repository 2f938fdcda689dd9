WITH applications AS (
    SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS entry_date
    FROM loan_orders
    WHERE business = 'phone' AND create_time IS NOT NULL
),
loans AS (
    SELECT order_id, borrower_id, entry_date, lag(order_id) OVER in_time AS previous_order_id,
           lag(entry_date) OVER in_time AS previous_entry_date,
           (lag(entry_date) OVER in_time + INTERVAL 3 MONTH)::DATE AS allowed_from
    FROM applications
    WHERE order_status = 81
    WINDOW in_time AS (PARTITION BY borrower_id ORDER BY create_time, order_id)
)
SELECT * FROM loans WHERE entry_date < allowed_from
