WITH held AS (
    SELECT 'songs' AS name, song_id AS key FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
    UNION ALL SELECT 'users', userid FROM users
    UNION ALL SELECT 'time', start_time::TEXT FROM time
), keyed AS (
    SELECT * FROM held WHERE key <> ''
), used AS (
    SELECT * FROM (
        SELECT unnest(['songs', 'artists', 'users', 'time']) AS name,
               unnest([song_id, artist_id, user_id, start_time::TEXT]) AS key
        FROM songplays)
    WHERE key <> ''
)
SELECT dimension,
       (SELECT count(*) FROM held WHERE name = dimension) AS row_count,
       (SELECT count(*) FROM held WHERE name = dimension AND coalesce(key, '') = '') AS blank_rows,
       (SELECT count(DISTINCT key) FROM keyed WHERE name = dimension) AS key_count,
       (SELECT count(*) FROM (SELECT name, key FROM keyed GROUP BY ALL HAVING count(*) > 1)
        WHERE name = dimension) AS repeated_keys,
       (SELECT count(*) FROM (FROM keyed EXCEPT FROM used) WHERE name = dimension) AS unused_keys,
       (SELECT count(*) FROM used ANTI JOIN keyed USING (name, key) WHERE name = dimension)
           AS orphan_facts,
       (SELECT count(*) FROM used JOIN keyed USING (name, key) WHERE name = dimension)
           AS paired_rows
FROM unnest(['songs', 'artists', 'users', 'time']) AS dimensions(dimension)
