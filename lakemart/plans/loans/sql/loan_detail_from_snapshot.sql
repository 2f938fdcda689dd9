SELECT order_id, borrower_id, user_id, terms, order_status, loan_amount,
       strftime(create_time + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS create_time,
       strftime(update_time + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS update_time,
       strftime(pay_time + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS pay_time,
       'nal' AS country_code, strftime(create_time + INTERVAL 1 HOUR, '%Y-%m-%d') AS dt
FROM loan_orders
WHERE business = 'phone' AND create_time IS NOT NULL
