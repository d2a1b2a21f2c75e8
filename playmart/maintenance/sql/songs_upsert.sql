WITH delivered AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration
    FROM catalog_delta WHERE song_id IS NOT NULL
), final AS (
    SELECT * FROM songs ANTI JOIN delivered USING (song_id)
    UNION ALL SELECT * FROM delivered
), differing AS (
    (FROM final EXCEPT FROM songs) UNION ALL (FROM songs EXCEPT FROM final)
)
SELECT *, CASE WHEN song_id IS NULL THEN 'unchanged'
               WHEN song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
               THEN 'inserted'
               WHEN song_id IN (SELECT song_id FROM differing) THEN 'updated'
               ELSE 'unchanged' END AS change
FROM final
