SELECT table_name, year::BIGINT AS year, month::INT AS month, nullif(artist_id, '') AS artist_id,
       nullif(userid, '') AS userid, count(*) AS row_count
FROM (
    SELECT 'songs' AS table_name, year, artist_id
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_records)
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, artist_id
    FROM (SELECT DISTINCT COLUMNS('^artist_') FROM catalog_records)
    UNION ALL BY NAME
    SELECT 'users' AS table_name, userId AS userid
    FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM log_records)
    UNION ALL BY NAME
    SELECT 'time' AS table_name, year(t) AS year, month(t) AS month
    FROM (SELECT DISTINCT ts, epoch_ms(ts - ts % 1000) AS t FROM log_records WHERE page = 'NextSong')
    UNION ALL BY NAME
    SELECT 'songplays' AS table_name, year, month FROM feed_songplays
)
GROUP BY 1, 2, 3, 4, 5
