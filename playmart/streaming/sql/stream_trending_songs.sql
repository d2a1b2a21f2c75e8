SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song_id))::INT
           AS position,
       song_id, count(*) AS plays
FROM (SELECT (floor(start_time / 21600000)::BIGINT - unnest([0, 1, 2, 3])) * 21600000
                 AS window_start,
             song_id
      FROM songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL)
GROUP BY window_start, song_id
QUALIFY position <= 5
