WITH first AS (
    SELECT user_id AS id, min(ts) AS t1
    FROM user_events WHERE page = 'NextSong' AND level = 'free' GROUP BY ALL
), second AS (
    SELECT *, (SELECT min(ts) FROM user_events
               WHERE user_id = id AND ts > t1 AND page = 'Upgrade') AS t2
    FROM first
), third AS (
    SELECT *, (SELECT min(ts) FROM user_events
               WHERE user_id = id AND ts > t2 AND page = 'Confirm Upgrade') AS t3
    FROM second
), fourth AS (
    SELECT *, (SELECT min(ts) FROM user_events
               WHERE user_id = id AND ts > t3 AND page = 'NextSong' AND level = 'paid') AS t4
    FROM third
)
SELECT date_trunc('week', epoch_ms(t1))::DATE AS week_start, count(t1) AS free_listeners,
       count(t2) AS viewed, count(t3) AS confirmed, count(t4) AS played_paid
FROM fourth
GROUP BY ALL
