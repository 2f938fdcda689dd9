WITH envelopes AS (SELECT *, try_cast(message AS JSON) AS envelope FROM (SELECT DISTINCT message FROM client_logs)),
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
decoded AS (SELECT event_name, try_cast(event_value AS JSON) AS properties FROM app_events),
members AS (
    SELECT event_name, unnest(json_keys(properties)) AS property, unnest(json_extract_string(properties, '$.*')) AS text
    FROM decoded
    WHERE event_name IS NOT NULL AND json_type(properties) = 'OBJECT'
)
SELECT lower(trim(event_name, ' ')) AS event_name, property, count(*) AS event_cnt,
       count(*) - count(nullif(text, '')) AS blank_cnt, count(DISTINCT nullif(text, '')) AS distinct_values
FROM members
GROUP BY ALL
