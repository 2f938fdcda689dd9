WITH fares AS (SELECT DISTINCT order_id, amount, coupon_amount FROM ride_payments WHERE kind = 'fare')
SELECT dt, product_id, sum(amount + coupon_amount - driver_price)::DECIMAL(28, 2) AS take_amount
FROM ride_orders JOIN fares USING (order_id)
GROUP BY ALL
