WITH heard AS (
    SELECT userId AS user_id, artist, length, ts, epoch_ms(ts)::DATE AS day,
           count(*) OVER (PARTITION BY userId, artist) AS artist_plays,
           day - (dense_rank() OVER (PARTITION BY userId ORDER BY day))::INT AS streak
    FROM plays WHERE userId <> ''
)
SELECT user_id, count(*) AS plays,
       coalesce(sum(length) FILTER (isfinite(length) AND length > 0), 0) AS seconds,
       count(DISTINCT artist) AS artists,
       first(artist ORDER BY artist_plays DESC, artist) FILTER (artist IS NOT NULL) AS top_artist,
       count(DISTINCT day)::INT AS active_days, max(streak_days)::INT AS longest_streak,
       min(ts) AS first_play, max(ts) AS last_play
FROM (SELECT *, count(DISTINCT day) OVER (PARTITION BY user_id, streak) AS streak_days FROM heard)
GROUP BY user_id
