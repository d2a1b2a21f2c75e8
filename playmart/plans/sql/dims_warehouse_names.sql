SELECT 'users' AS table_name, * FROM users AS renamed(user_id, first_name, last_name, gender, level)
UNION ALL BY NAME
SELECT 'artists' AS table_name, *
FROM artists AS renamed(artist_id, name, location, latitude, longitude)
