WITH RECURSIVE passengers AS (
    SELECT DISTINCT passenger_id, nullif(inviter_id, 0) AS inviter_id FROM passenger_snapshots WHERE dt = '2020-01-07'
),
trees AS (
    SELECT passenger_id, passenger_id AS root_id, 0 AS depth
    FROM passengers
    WHERE inviter_id IS NULL OR inviter_id NOT IN (SELECT passenger_id FROM passengers)
    UNION ALL
    SELECT invited.passenger_id, root_id, depth + 1
    FROM trees JOIN passengers invited ON invited.inviter_id = trees.passenger_id
)
SELECT passenger_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS tree_size,
       root_id IS NULL AS in_loop
FROM passengers LEFT JOIN trees USING (passenger_id)
