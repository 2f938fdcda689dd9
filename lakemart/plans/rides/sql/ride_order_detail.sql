WITH passengers AS (SELECT DISTINCT * FROM passenger_snapshots),
fares AS (
    SELECT order_id, sum(amount) AS paid
    FROM (SELECT DISTINCT * FROM ride_payments WHERE kind = 'fare')
    GROUP BY order_id
)
SELECT o.order_id, o.passenger_id, o.driver_id, o.city_id, o.product_id, o.status, o.price,
       if(o.create_time = 0, 0, o.create_time + 3600) AS create_time,
       if(o.take_time = 0, 0, o.take_time + 3600) AS take_time,
       if(o.arrive_time = 0, 0, o.arrive_time + 3600) AS arrive_time,
       if(o.finish_time = 0, 0, o.finish_time + 3600) AS finish_time,
       if(o.cancel_time = 0, 0, o.cancel_time + 3600) AS cancel_time,
       p.register_time AS passenger_register_time, p.inviter_id, inviter.city_id AS inviter_city_id,
       f.paid::DECIMAL(28, 2) AS pay_amount, coalesce(o.country_code, 'nal') AS country_code, o.dt
FROM ride_orders o
LEFT JOIN passengers p ON p.passenger_id = o.passenger_id AND p.dt = o.dt
LEFT JOIN passengers inviter ON inviter.passenger_id = p.inviter_id AND inviter.dt = o.dt
LEFT JOIN fares f ON f.order_id = o.order_id
WHERE make_timestamp((o.create_time + 3600) * 1000000)::DATE::VARCHAR = o.dt
