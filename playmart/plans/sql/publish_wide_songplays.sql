SELECT songplays.*, title, release_year, name AS artist_name,
       resolved_artists.location AS artist_location, latitude AS artist_latitude,
       longitude AS artist_longitude, gender, hour, day, week, weekday
FROM songplays
LEFT JOIN (SELECT song_id, min(title) AS title, min(year) FILTER (year > 0) AS release_year
           FROM song_catalog GROUP BY song_id) USING (song_id)
LEFT JOIN resolved_artists USING (artist_id)
LEFT JOIN (SELECT userId AS user_id, min(gender) AS gender
           FROM activity_log WHERE userId <> '' GROUP BY userId) USING (user_id)
LEFT JOIN time USING (start_time)
