WITH starts AS (
    SELECT DISTINCT user_id, session_id, ts, artist, song
    FROM user_events WHERE page = 'NextSong' AND session_id IS NOT NULL
), waits AS (
    SELECT *, lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts) - ts AS wait
    FROM (SELECT DISTINCT user_id, session_id, ts FROM starts)
)
SELECT artist, song, count(*) AS starts, count(wait) AS judged,
       count(*) FILTER (wait < 30000) AS skips, skips / nullif(judged, 0) AS skip_rate
FROM starts JOIN waits USING (user_id, session_id, ts)
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
