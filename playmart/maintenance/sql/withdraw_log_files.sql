WITH events AS (
    SELECT *, starts_with(file_path, 'log-data/2020-12-0') AS withdrawn FROM filed_log_records
), stored AS (
    SELECT 'users' AS table_name, NULL::TIMESTAMP AS t,
           bool_or(withdrawn) AS withdrawn, bool_or(NOT withdrawn) AS remains
    FROM events
    GROUP BY userId, firstName, lastName, gender, level
    UNION ALL
    SELECT 'time', epoch_ms(ts - ts % 1000), bool_or(withdrawn), bool_or(NOT withdrawn)
    FROM events
    WHERE page = 'NextSong'
    GROUP BY ts
    UNION ALL
    SELECT 'songplays', epoch_ms(ts), bool_or(withdrawn), bool_or(NOT withdrawn)
    FROM events JOIN catalog_records ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong'
    GROUP BY ts, userId, level, song_id, artist_id, sessionId, location, userAgent
)
SELECT table_name, year(t)::INT AS year, month(t)::INT AS month, count(*) AS rows_before,
       count(*) FILTER (remains) AS rows_after,
       count(*) FILTER (remains AND withdrawn) AS rows_shared
FROM stored
GROUP BY ALL
