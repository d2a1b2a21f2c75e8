SELECT grouping(month, level, gender, decade)::INT AS rolled_up, month, level, gender, decade,
       count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
FROM (
    SELECT user_id, strftime(epoch_ms(start_time), '%Y-%m') AS month, level,
           (SELECT min(gender) FROM users WHERE userid = user_id AND userid <> '') AS gender,
           (SELECT min(songs.year) // 10 * 10 FROM songs
            WHERE songs.song_id = songplays.song_id AND songs.year > 0) AS decade
    FROM songplays
)
GROUP BY CUBE (month, level, gender, decade)
HAVING count(*) > 0
