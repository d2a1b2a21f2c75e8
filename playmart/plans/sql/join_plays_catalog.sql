SELECT ts AS start_time, userId AS user_id, level, song_id, artist_id, sessionId AS session_id,
       location, userAgent AS user_agent
FROM activity_log
JOIN (SELECT DISTINCT artist_name, title, duration, song_id, artist_id FROM song_catalog)
  ON artist = artist_name AND song = title AND length = duration
WHERE page = 'NextSong'
