SELECT artist_name, title, level, count(*) AS plays,
       count(DISTINCT nullif(user_id, '')) AS listeners
FROM songplays
LEFT JOIN (SELECT song_id, min(title) AS title FROM songs GROUP BY ALL) USING (song_id)
LEFT JOIN (SELECT artist_id, min(nullif(artist_name, '')) AS artist_name FROM artists GROUP BY ALL)
    USING (artist_id)
GROUP BY ALL
