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
)
SELECT log_time, event_index, event_name, event_time, event_value,
       payload ->> '$.common.user_id' AS user_id,
       payload ->> '$.common.device_id' AS device_id,
       payload ->> '$.common.platform' AS platform,
       payload ->> '$.common.app_version' AS app_version,
       payload ->> '$.common.city_code' AS city_code,
       dt, hour
FROM app_events
