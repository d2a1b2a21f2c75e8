SELECT (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS position, song_id, title,
       count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
FROM songplays JOIN (SELECT song_id, min(title) AS title FROM songs GROUP BY ALL) USING (song_id)
GROUP BY song_id, title
QUALIFY position <= 10
