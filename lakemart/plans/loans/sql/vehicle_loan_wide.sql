WITH counts AS (SELECT order_id, count(*) AS audits FROM loan_audits GROUP BY order_id),
decisions AS (
    SELECT order_id, audit_type, status, audit_mon, create_time + INTERVAL 1 HOUR AS decided
    FROM loan_audits
    QUALIFY row_number() OVER (PARTITION BY order_id, audit_type ORDER BY create_time DESC, id DESC) = 1
)
SELECT o.order_id, borrower_id, order_status, terms, apply_amount, loan_amount, vehicle.vehicle_type,
       vehicle.brand_id, vehicle.vehicle_valuation, related.w1_annual_income, related.w2_annual_income,
       coalesce(audits, 0) AS audit_cnt,
       d0.status AS first_status, d0.audit_mon AS first_amount, d0.decided AS first_time,
       d1.status AS second_status, d1.audit_mon AS second_amount, d1.decided AS second_time,
       d2.status AS final_status, d2.audit_mon AS final_amount, d2.decided AS final_time,
       'nal' AS country_code, '2020-01-07' AS dt
FROM loan_orders o
LEFT JOIN counts ON counts.order_id = o.order_id
LEFT JOIN decisions d0 ON d0.order_id = o.order_id AND d0.audit_type = 0
LEFT JOIN decisions d1 ON d1.order_id = o.order_id AND d1.audit_type = 1
LEFT JOIN decisions d2 ON d2.order_id = o.order_id AND d2.audit_type = 2
WHERE business = 'vehicle'
