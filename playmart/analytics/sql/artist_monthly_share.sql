SELECT year, month, artist_id, count(*) AS plays, count(*) / min(all_plays) AS play_share,
       sum(1 / user_plays) / min(all_users) AS listener_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY year, month) AS all_plays,
           count(DISTINCT user_id) OVER (PARTITION BY year, month) AS all_users,
           count(*) OVER (PARTITION BY year, month, user_id) AS user_plays
    FROM songplays
    WHERE level = 'paid' AND start_time IS NOT NULL AND user_id <> '' AND artist_id <> ''
)
GROUP BY year, month, artist_id
