WITH homes AS (
    SELECT artist_id, radians(artist_latitude) AS north, radians(artist_longitude) AS east
    FROM artists
    WHERE artist_id <> '' AND artist_latitude BETWEEN -90 AND 90
      AND artist_longitude BETWEEN -180 AND 180
    QUALIFY 1 = row_number() OVER (PARTITION BY artist_id
                                   ORDER BY artist_latitude, artist_longitude)
), distances AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin((b.north - a.north) / 2) ** 2
               + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))))::BIGINT AS metres
    -- 0.008 radians of latitude are a little over 50 km.
    FROM homes AS a JOIN homes AS b ON b.north BETWEEN a.north - 0.008 AND a.north + 0.008
    WHERE a.artist_id <> b.artist_id
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY metres, other_artist_id))::INT
           AS position,
       other_artist_id, metres
FROM distances
WHERE metres <= 50000
QUALIFY position <= 5
