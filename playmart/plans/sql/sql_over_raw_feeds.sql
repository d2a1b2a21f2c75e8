SELECT page, auth,
       count(DISTINCT event) AS events,
       count(DISTINCT nullif(userId, '')) AS users,
       count(DISTINCT event) FILTER (title IS NOT NULL) AS matched_events,
       count(DISTINCT song_id) AS songs
FROM (SELECT *, row_number() OVER () AS event FROM log_records)
LEFT JOIN catalog_records ON artist = artist_name AND song = title AND length = duration
GROUP BY page, auth
