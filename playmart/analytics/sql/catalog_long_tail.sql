SELECT song_id, plays, row_number() OVER ranking AS position,
       (sum(plays) OVER ranking)::BIGINT AS cumulative_plays,
       cumulative_plays / nullif(sum(plays) OVER (), 0) AS cumulative_share
FROM (
    SELECT song_id, count(songplays.song_id) AS plays
    FROM (SELECT DISTINCT song_id FROM songs WHERE song_id IS NOT NULL)
    LEFT JOIN songplays USING (song_id)
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY plays DESC, song_id)
