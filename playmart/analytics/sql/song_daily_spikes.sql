WITH daily AS (
    SELECT song_id, epoch_ms(start_time)::DATE AS day, count(*) AS plays
    FROM songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
)
SELECT now.*, coalesce(sum(earlier.plays), 0)::BIGINT AS prior_plays
FROM daily AS now
LEFT JOIN daily AS earlier
  ON earlier.song_id = now.song_id AND earlier.day BETWEEN now.day - 7 AND now.day - 1
GROUP BY ALL
HAVING now.plays >= 5 AND 7 * now.plays > 3 * prior_plays
