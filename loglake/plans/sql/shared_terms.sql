-- The relations that the other statements in this folder build on. All times are UTC.
WITH decoded AS (
    -- Invalid payloads are cut into UTF-8 sequences, and each broken one becomes U+FFFD.
    SELECT partition_id, msg_offset, value,
           make_timestamp(epoch_us(broker_time)) AS broker_time,
           coalesce(try(decode(value)), array_to_string([
               coalesce(try(decode(unhex(piece))), chr(65533))
               FOR piece IN regexp_extract_all(
                   hex(value),
                   '(C[2-9A-F]|D.)[89AB].'
                   || '|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
                   || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}'
                   || '|..')
           ], '')) AS line
    FROM topic_records
), parsed AS (
    SELECT *,
           string_split(line, ',')[1] AS "timestamp",
           string_split(line, ',')[2] AS ip,
           string_split(line, ',')[3] AS agent,
           if(broker_time < TIMESTAMP '2024-03-28 12:00:00', 1, 2) AS run_no
    FROM decoded
), json_objects AS (
    SELECT file_name, json_line,
           if(try(json_type(json_line)) = 'OBJECT', json_line, NULL) AS object
    FROM landing_lines
    WHERE regexp_matches(json_line, '[^[:space:]]')
), json_rows AS (
    SELECT file_name, object ->> 'timestamp' AS "timestamp", object ->> 'ip' AS ip,
           object ->> 'agent' AS agent, if(object IS NULL, json_line, NULL) AS corrupt_line
    FROM json_objects
), landed AS (
    SELECT "timestamp", ip, agent, corrupt_line,
           if(committed_at < TIMESTAMPTZ '2024-03-28 12:00:00Z', 1, 2) AS run_no
    FROM json_rows JOIN (SELECT DISTINCT * FROM landing_commits) USING (file_name)
), times AS (
    SELECT "timestamp",
           try_cast(regexp_extract("timestamp", '[\d-]{10}(.[\d:.]+)?') AS TIMESTAMP)
               - coalesce(try_cast(regexp_extract("timestamp", '[+-]\d\d:\d\d').ltrim('+')
                                   AS INTERVAL), INTERVAL 0 HOUR) AS event_time,
           strftime(event_time, '%Y-%m-%d') AS day,
           time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end
    FROM (SELECT "timestamp" FROM parsed
          UNION SELECT "timestamp" FROM lake_logs
          UNION SELECT "timestamp" FROM staged_logs
          UNION SELECT "timestamp" FROM landed)
    WHERE regexp_full_match(
        "timestamp",
        '[[:space:]]*\d{4}-\d\d-\d\d'
        || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?[[:space:]]*')
), topic AS (
    SELECT * FROM parsed LEFT JOIN times USING ("timestamp")
), lake AS (
    SELECT * FROM lake_logs LEFT JOIN times USING ("timestamp")
), staged AS (
    SELECT * FROM staged_logs LEFT JOIN times USING ("timestamp")
), lake_sightings AS (
    SELECT * FROM lake WHERE ip IS NOT NULL AND event_time IS NOT NULL
), topic_events AS (
    -- "watermark" is a stream's at its end, "restart_watermark" its watermark after the first run.
    SELECT *,
           max(event_time) OVER () - INTERVAL 10 MINUTE AS watermark,
           max(if(run_no = 1, event_time, NULL)) OVER () - INTERVAL 10 MINUTE AS restart_watermark,
           coalesce(run_no = 2 AND window_end <= restart_watermark, false) AS is_late
    FROM topic
    WHERE event_time IS NOT NULL
), topic_sightings AS (
    SELECT *, max(event_time) OVER () - INTERVAL 10 MINUTE AS watermark
    FROM topic
    WHERE ip IS NOT NULL AND event_time IS NOT NULL
), verdicts AS (
    SELECT ip, if(first(automated ORDER BY reviewed_at DESC, automated DESC), 'robot', 'person')
                   AS sender
    FROM ip_labels
    WHERE automated IS NOT NULL
    GROUP BY ip
), filled_windows AS (
    SELECT day, window_start, count(event_time) AS count
    FROM (SELECT day, unnest(range(day::TIMESTAMP, day::TIMESTAMP + INTERVAL 1 DAY,
                                   INTERVAL 10 MINUTE)) AS window_start
          FROM (SELECT DISTINCT day FROM lake))
    LEFT JOIN lake USING (day, window_start)
    GROUP BY ALL
)
