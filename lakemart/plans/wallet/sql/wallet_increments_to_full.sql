WITH states AS (
    SELECT *, coalesce(
        try_strptime(update_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ']),
        try_strptime(create_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ'])) AS version_time
    FROM wallet_orders
)
SELECT order_no, user_id, service_type, order_status, actual_pay_amount, version_time, dt AS source_dt
FROM states
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY version_time DESC NULLS LAST, dt DESC) = 1
