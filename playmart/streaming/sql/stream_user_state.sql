SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen,
       last(level ORDER BY ts, level) FILTER (level IS NOT NULL) AS level,
       last(artist ORDER BY ts, artist, song) FILTER (names_track) AS last_artist,
       last(song ORDER BY ts, artist, song) FILTER (names_track) AS last_song
FROM (SELECT *, page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AS names_track
      FROM user_events)
GROUP BY user_id
