WITH snapshots AS (SELECT DISTINCT * FROM passenger_snapshots),
days AS (SELECT dt, lead(dt) OVER (ORDER BY dt) AS next_dt FROM (SELECT DISTINCT dt FROM snapshots)),
earlier AS (
    SELECT snapshots.* REPLACE (next_dt AS dt) FROM snapshots JOIN days ON days.dt = snapshots.dt
    WHERE next_dt IS NOT NULL
),
increments AS (
    SELECT fresh.*, if(earlier.dt IS NULL, 'insert', 'update') AS change_type
    FROM (SELECT * FROM snapshots EXCEPT SELECT * FROM earlier) fresh
    LEFT JOIN earlier ON earlier.dt = fresh.dt AND earlier.passenger_id = fresh.passenger_id
    UNION ALL
    SELECT *, 'delete' FROM earlier ANTI JOIN snapshots USING (dt, passenger_id)
)
SELECT dt, passenger_id, change_type, take_order, balance, city_id, login_time FROM increments
