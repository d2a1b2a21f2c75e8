SELECT table_name, year::BIGINT AS year, month::INT AS month, count(*) AS row_count,
       greatest(1, count(*) // 2000000) AS file_count
FROM (
    SELECT 'songs' AS table_name, year, NULL AS month FROM songs
    UNION ALL SELECT 'artists', NULL, NULL FROM artists
    UNION ALL SELECT 'users', NULL, NULL FROM users
    UNION ALL SELECT 'time', year, month FROM time
    UNION ALL SELECT 'songplays', year, month FROM songplays
)
GROUP BY table_name, year, month
