SELECT DISTINCT order_id, amount, coupon_amount, dt, product_id, driver_price,
       (amount::DECIMAL(20, 2) + coupon_amount - driver_price)::DECIMAL(20, 2) AS take_amount
FROM ride_orders o JOIN ride_payments p USING (order_id)
WHERE kind = 'fare' AND p.create_time - o.create_time BETWEEN 0 AND 86400
