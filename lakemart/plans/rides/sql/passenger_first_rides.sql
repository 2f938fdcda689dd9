SELECT passenger_id, min(create_time) AS create_time, '2020-01-07' AS dt
FROM ride_orders o
WHERE status IN (4, 5) AND passenger_id IS NOT NULL AND (o.dt = 'his' OR o.dt <= '2020-01-07')
GROUP BY passenger_id
