WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id,
           nullif(trim(regexp_replace(lower(artist_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name
    FROM song_catalog WHERE artist_id <> ''
), reachable(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reachable.artist_id, namesake.artist_id
    FROM reachable
    JOIN names AS own ON own.artist_id = other_id
    JOIN names AS namesake USING (name)
)
SELECT artist_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
