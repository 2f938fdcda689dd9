SELECT dt, coalesce(country_code, 'nal') AS country_code, city_id, product_id,
       sum(if(status = 5 AND pay_status = 1 AND product_id BETWEEN 1 AND 4 AND pay_mode > 1,
              coalesce(price, 0) + coalesce(tip, 0) + coalesce(surcharge, 0) + coalesce(pax_insurance_price, 0),
              0))::DECIMAL(28, 2) AS online_pay_price
FROM ride_orders
WHERE dt <> 'his' AND city_id <> 99901 AND product_id <> 99
GROUP BY ALL
