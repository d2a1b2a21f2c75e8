SELECT artist, song, length,
       CASE WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'missing_field'
            WHEN NOT EXISTS (FROM song_catalog WHERE artist_name = artist) THEN 'unknown_artist'
            WHEN NOT EXISTS (FROM song_catalog WHERE artist_name = artist AND title = song)
            THEN 'unknown_title'
            ELSE 'length_differs' END AS reason,
       plays
FROM (SELECT artist, song, length, count(*) AS plays FROM plays GROUP BY ALL)
ANTI JOIN song_catalog ON artist = artist_name AND song = title AND length = duration
