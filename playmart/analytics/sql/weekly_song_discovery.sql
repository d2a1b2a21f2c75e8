SELECT date_trunc('week', epoch_ms(start_time))::DATE AS week_start, count(*) AS plays,
       count(*) FILTER (song_hearing = 1) AS new_songs,
       count(*) FILTER (artist_hearing = 1) AS new_artists,
       count(*) FILTER (song_hearing > 1) / count(*) AS repeat_share
FROM (
    SELECT start_time,
           row_number() OVER (PARTITION BY user_id, song_id ORDER BY start_time) AS song_hearing,
           row_number() OVER (PARTITION BY user_id, artist_id ORDER BY start_time) AS artist_hearing
    FROM songplays
    WHERE start_time IS NOT NULL AND user_id <> '' AND song_id <> '' AND artist_id <> ''
)
GROUP BY week_start
