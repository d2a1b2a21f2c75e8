SELECT artist_location, count(*) AS plays, count(DISTINCT artist_id) AS artists,
       count(DISTINCT nullif(user_id, '')) AS listeners,
       count(*) FILTER (isodow(epoch_ms(start_time)) >= 6) AS weekend_plays
FROM songplays
JOIN (SELECT DISTINCT artist_id, artist_location FROM artists) USING (artist_id)
WHERE artist_location <> ''
GROUP BY ALL
