WITH days AS (SELECT (DATE '2019-12-25' + range::INTEGER)::VARCHAR AS dt FROM range(15)),
hours AS (SELECT dt, lpad(unnest(range(24))::VARCHAR, 2, '0') AS hour FROM days),
expected AS (
    SELECT unnest(['driver_changes', 'passenger_changes', 'wallet_changes', 'client_logs']) AS table_name, dt, hour
    FROM hours
    UNION ALL
    SELECT unnest(['ride_orders', 'passenger_snapshots']), dt, 'all' FROM days
)
SELECT * FROM expected
EXCEPT SELECT 'driver_changes', dt, hour FROM driver_changes
EXCEPT SELECT 'passenger_changes', dt, hour FROM passenger_changes
EXCEPT SELECT 'wallet_changes', dt, hour FROM wallet_changes
EXCEPT SELECT 'client_logs', dt, hour FROM client_logs
EXCEPT SELECT 'ride_orders', dt, 'all' FROM ride_orders
EXCEPT SELECT 'passenger_snapshots', dt, 'all' FROM passenger_snapshots
