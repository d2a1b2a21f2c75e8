WITH instants AS (
    SELECT *,
           coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS opens
    FROM (SELECT DISTINCT user_id, ts FROM user_events WHERE page = 'NextSong')
)
SELECT user_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS plays
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM instants)
GROUP BY user_id, number
