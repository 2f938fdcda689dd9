WITH days AS (SELECT (DATE '2019-12-25' + range::INTEGER)::VARCHAR AS dt FROM range(14)),
batch AS (
    SELECT dt, count(*) AS cnt, sum(actual_pay_amount) AS amount
    FROM wallet_orders
    WHERE service_type = 'topup' AND order_status = 'SUCCESS'
      AND (try_strptime(create_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%dT%H:%M:%SZ'])
           + INTERVAL 1 HOUR)::DATE::VARCHAR = dt
    GROUP BY dt
),
newest AS (
    SELECT days.dt, __deleted, service_type, actual_pay_amount AS paid, order_status = 'SUCCESS' AS success,
           make_timestamp((create_time + 3600000) * 1000)::DATE::VARCHAR = days.dt AS that_day
    FROM days
    JOIN wallet_changes log ON log.dt || log.hour BETWEEN (days.dt::DATE - 1) || '23' AND days.dt || '23'
    QUALIFY row_number() OVER (
        PARTITION BY days.dt, __table, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
),
live AS (SELECT * FROM newest WHERE __deleted = 'false' AND service_type = 'topup'),
sums AS (
    SELECT dt, coalesce(max(cnt), 0) AS batch_cnt, coalesce(max(amount), 0)::BIGINT AS batch_amount,
           count(service_type) AS live_cnt, coalesce(sum(paid), 0)::BIGINT AS live_amount,
           count(*) FILTER (success) AS success_cnt, coalesce(sum(paid) FILTER (success), 0)::BIGINT AS success_amount,
           count(*) FILTER (success AND that_day) AS final_cnt,
           coalesce(sum(paid) FILTER (success AND that_day), 0)::BIGINT AS final_amount
    FROM days LEFT JOIN batch USING (dt) LEFT JOIN live USING (dt)
    GROUP BY dt
)
SELECT *, batch_cnt - final_cnt AS cnt_diff, batch_amount - final_amount AS amount_diff FROM sums
