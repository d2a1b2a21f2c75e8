SELECT * REPLACE (nullif(artist_id, '') AS artist_id)
FROM (
    SELECT DISTINCT 'songs' AS table_name, song_id, title, artist_id, year, duration
    FROM catalog_records
    UNION ALL BY NAME
    SELECT DISTINCT 'artists' AS table_name, artist_id, artist_name, artist_location,
           artist_latitude, artist_longitude
    FROM catalog_records
)
