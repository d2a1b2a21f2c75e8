WITH active AS (
    SELECT DISTINCT user_id, epoch_ms(ts)::DATE AS seen FROM user_events WHERE page = 'NextSong'
)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS listeners_1d,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d, listeners_1d / listeners_28d AS stickiness
FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
