WITH reviews AS (
    SELECT *, bool_or(status = 2) OVER (PARTITION BY order_id, audit_type) AS reworked
    FROM loan_audits
    QUALIFY row_number() OVER (PARTITION BY order_id, audit_type ORDER BY create_time DESC, id DESC) = 1
)
SELECT strftime(o.create_time + INTERVAL 1 HOUR, '%Y-%m') AS month_entry, audit_type, count(*) AS review_cnt,
       count(*) FILTER (status = 0) AS passed_cnt, count(*) FILTER (status = 1) AS rejected_cnt,
       count(*) FILTER (status = 2) AS returned_cnt, count(*) FILTER (reworked) AS reworked_cnt,
       sum(if(status = 0, audit_mon, 0))::BIGINT AS approved_amount,
       sum(date_sub('second', o.create_time, r.create_time))::BIGINT AS wait_seconds
FROM loan_orders o JOIN reviews r USING (order_id)
WHERE business = 'vehicle' AND o.create_time IS NOT NULL
GROUP BY ALL
