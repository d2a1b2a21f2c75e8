WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, song_id FROM songplays
          WHERE user_id <> '' AND session_id IS NOT NULL AND song_id IS NOT NULL)
)
SELECT a.song_id,
       (row_number() OVER (PARTITION BY a.song_id
                           ORDER BY count(*) * count(*) / b.sessions DESC, b.song_id))::INT
           AS position,
       b.song_id AS other_song_id, count(*) AS shared,
       count(*) / sqrt(a.sessions * b.sessions) AS cosine
FROM members AS a JOIN members AS b USING (user_id, session_id)
WHERE a.song_id <> b.song_id
GROUP BY a.song_id, a.sessions, b.song_id, b.sessions
HAVING count(*) >= 2
QUALIFY position <= 10
