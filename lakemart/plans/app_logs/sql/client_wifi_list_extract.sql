WITH envelopes AS (SELECT *, try_cast(message AS JSON) AS envelope FROM client_logs),
uploads AS (
    SELECT * EXCLUDE (message, envelope), try_cast(envelope ->> 'msg' AS JSON) AS payload
    FROM envelopes
    WHERE (envelope ->> 'type') = 'wallet'
),
listed AS (
    SELECT *, unnest(json_extract(payload, '$.events[*]')) AS item,
           unnest(range(json_array_length(payload, '$.events')::BIGINT))::INTEGER AS event_index
    FROM uploads
),
app_events AS (
    SELECT *, item ->> 'event_name' AS event_name, item ->> 'event_value' AS event_value,
           try_cast(regexp_extract(item ->> 'event_time', '^[0-9]{1,18}$') AS BIGINT) AS event_time
    FROM listed
),
-- DuckDB accepts a trailing comma in a JSON list.
sightings AS (
    SELECT payload ->> '$.common.device_id' AS device_id,
           unnest(json_extract(try_cast(try_cast(event_value AS JSON) ->> 'list' AS JSON), '$[*]')) AS point
    FROM app_events
    WHERE event_name = 'wifi_scan'
)
SELECT upper(point ->> 'bssid') AS bssid, point ->> 'ssid' AS ssid, count(*) AS sighting_cnt,
       count(DISTINCT device_id) AS device_cnt
FROM sightings
WHERE (point ->> 'bssid') IS NOT NULL
GROUP BY ALL
