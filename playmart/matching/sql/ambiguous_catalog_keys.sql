SELECT *, (SELECT count(*) FROM plays
           WHERE artist = artist_name AND song = title AND length = duration) AS plays
FROM (
    SELECT artist_name, title, duration, count(DISTINCT song_id) AS song_count,
           list_sort(list(DISTINCT song_id)) AS song_ids
    FROM song_catalog
    WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
      AND song_id IS NOT NULL
    GROUP BY ALL
)
WHERE song_count > 1
