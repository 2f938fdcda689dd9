SELECT borrower_id, count(*) AS loan_cnt, min(create_time + INTERVAL 1 HOUR)::DATE AS first_entry,
       max(create_time + INTERVAL 1 HOUR)::DATE AS last_entry
FROM loan_orders
WHERE business = 'phone' AND order_status = 81
GROUP BY borrower_id
HAVING count(*) > 1
