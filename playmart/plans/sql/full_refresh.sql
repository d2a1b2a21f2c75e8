WITH keys AS (
    SELECT 'songs' AS table_name, song_id AS key
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_records)
    UNION ALL
    SELECT 'artists', artist_id FROM (SELECT DISTINCT COLUMNS('^artist_') FROM catalog_records)
    UNION ALL
    SELECT 'users', userId
    FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM log_records)
    UNION ALL
    SELECT 'plays', ts::TEXT
    FROM (SELECT DISTINCT * EXCLUDE (bad_line) FROM log_records WHERE page = 'NextSong')
    UNION ALL
    SELECT DISTINCT 'time', ts::TEXT FROM log_records WHERE page = 'NextSong'
    UNION ALL
    SELECT 'songplays', start_time::TEXT FROM feed_songplays
), outputs AS (
    SELECT table_name, unnest(if(table_name = 'plays', ['csv'], ['csv', 'parquet'])) AS format
    FROM unnest(['songs', 'artists', 'users', 'plays', 'time', 'songplays']) AS names(table_name)
)
SELECT table_name, format, count(keys.table_name) AS row_count,
       count(DISTINCT nullif(key, '')) AS key_count
FROM outputs LEFT JOIN keys USING (table_name)
GROUP BY ALL
