WITH envelopes AS (SELECT *, try_cast(message AS JSON) AS envelope FROM client_logs),
uploads AS (
    SELECT * EXCLUDE (message, envelope), try_cast(envelope ->> 'msg' AS JSON) AS payload
    FROM envelopes
    WHERE (envelope ->> 'type') = 'wallet'
),
chosen AS (
    SELECT *, regexp_extract(payload ->> '$.common.device_screen', '^(\d{1,5})x(\d{1,5})$', ['wide', 'high']) AS screen
    FROM uploads
    WHERE (payload ->> '$.common.app_version') = '5.4.0.61'
)
SELECT log_time, dt, hour, payload ->> '$.common.device_id' AS device_id,
       lower(trim(payload ->> '$.common.platform', ' ')) AS platform,
       upper(trim(payload ->> '$.common.device_manufacturer', ' ')) AS device_manufacturer,
       try_cast(screen.wide AS INTEGER) AS screen_width, try_cast(screen.high AS INTEGER) AS screen_height,
       payload ->> '$.events[0].event_name' AS first_event
FROM chosen
