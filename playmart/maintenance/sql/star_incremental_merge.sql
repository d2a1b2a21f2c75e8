WITH catalog AS (
    FROM song_catalog UNION ALL FROM catalog_delta
), log AS (
    FROM activity_log UNION ALL FROM activity_delta
)
SELECT 'songs' AS table_name, count(*) AS row_count,
       count(DISTINCT nullif(song_id, '')) AS key_count
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog)
UNION ALL
SELECT 'artists', count(*), count(DISTINCT nullif(artist_id, ''))
FROM (SELECT DISTINCT COLUMNS('^artist_') FROM catalog)
UNION ALL
SELECT 'users', count(*), count(DISTINCT nullif(userId, ''))
FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM log)
UNION ALL
SELECT 'time', count(*), count(ts)
FROM (SELECT DISTINCT ts FROM log WHERE page = 'NextSong')
UNION ALL
SELECT 'songplays', count(*), count(DISTINCT start_time)
FROM (SELECT DISTINCT * EXCLUDE (late_event, late_song) FROM matches)
