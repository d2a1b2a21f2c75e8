SELECT epoch_ms(ts)::DATE AS day,
       count(*) FILTER (step = 1) AS log_rows,
       count(*) FILTER (step = 2) AS play_rows,
       count(*) FILTER (step = 3) AS plays,
       count(*) FILTER (step = 4) AS matched_plays,
       count(*) FILTER (step = 5) AS facts
FROM (
    SELECT 1 AS step, ts FROM activity_log
    UNION ALL SELECT 2, ts FROM activity_log WHERE page = 'NextSong'
    UNION ALL SELECT 3, ts FROM plays
    UNION ALL SELECT 4, ts FROM plays
    SEMI JOIN song_catalog ON artist = artist_name AND song = title AND length = duration
    UNION ALL SELECT 5, start_time FROM songplays
)
GROUP BY ALL
