SELECT 'songs' AS table_name, song_id, title, artist_id, year, duration FROM song_catalog
UNION ALL BY NAME
SELECT 'artists' AS table_name, artist_id, artist_name, artist_location, artist_latitude,
       artist_longitude
FROM song_catalog
UNION ALL BY NAME
SELECT 'users' AS table_name, userId AS userid, firstName, lastName, gender, level FROM activity_log
