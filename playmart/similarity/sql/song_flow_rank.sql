WITH RECURSIVE nodes AS (
    SELECT song_id, sum(transitions) AS leaving, count(*) OVER () AS size
    FROM (SELECT song_id, transitions FROM transitions
          UNION ALL SELECT next_song_id, 0 FROM transitions)
    GROUP BY song_id
), steps(step, song_id, leaving, size, score) AS (
    SELECT 0, song_id, leaving, size, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, song_id, leaving, size,
           0.15 / size
           + 0.85 * (coalesce(passed, 0) + sum(if(leaving = 0, score, 0)) OVER () / size)
    FROM steps
    LEFT JOIN (SELECT next_song_id, sum(score * transitions / leaving) AS passed
               FROM steps JOIN transitions USING (song_id) GROUP BY ALL)
      ON next_song_id = song_id
    WHERE step < 20
)
SELECT song_id, score FROM steps WHERE step = 20
