WITH chart AS (
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT
               AS position,
           song_id, plays
    FROM (SELECT date_trunc('week', epoch_ms(start_time))::DATE AS week_start, song_id,
                 count(*) AS plays
          FROM songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 40
)
SELECT now.*,
       min(so_far.position) FILTER (so_far.week_start = now.week_start - 7) AS previous_position,
       min(so_far.position) AS peak_position, count(*)::INT AS weeks_on_chart
FROM chart AS now
JOIN chart AS so_far ON so_far.song_id = now.song_id AND so_far.week_start <= now.week_start
GROUP BY ALL
