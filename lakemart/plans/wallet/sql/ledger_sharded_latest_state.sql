WITH newest AS (
    SELECT * FROM wallet_changes
    QUALIFY row_number() OVER (PARTITION BY __table, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT __table AS shard, id, order_no, user_id, service_type, order_status, actual_pay_amount, create_time,
       __ts_ms AS changed_ms
FROM newest
WHERE __deleted = 'false'
