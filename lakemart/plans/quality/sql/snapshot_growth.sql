WITH days AS (
    SELECT dt, count(*) AS row_count, list(DISTINCT passenger_id) AS ids FROM passenger_snapshots GROUP BY dt
),
paired AS (
    SELECT today.*, previous.row_count AS previous_count, previous.ids AS previous_ids,
           if(previous.dt IS NULL, NULL, len(list_intersect(today.ids, previous.ids))) AS kept
    FROM days today LEFT JOIN days previous ON previous.dt::DATE = today.dt::DATE - 1
)
SELECT dt, row_count, previous_count, row_count - previous_count AS growth, len(ids) - kept AS added_keys,
       len(previous_ids) - kept AS removed_keys
FROM paired
