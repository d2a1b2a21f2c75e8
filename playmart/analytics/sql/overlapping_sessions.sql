WITH spans AS (
    SELECT user_id, session_id, min(ts) AS opens, max(ts) AS closes, min(location) AS place
    FROM user_events WHERE session_id IS NOT NULL AND location <> '' GROUP BY ALL
)
SELECT a.user_id, count(*) FILTER (a.session_id < b.session_id) AS clashes,
       count(DISTINCT a.session_id) AS sessions, count(DISTINCT a.place) AS places
FROM spans AS a
JOIN spans AS b
  ON a.user_id = b.user_id AND a.place <> b.place AND a.opens <= b.closes AND b.opens <= a.closes
GROUP BY ALL
