WITH expected AS (
    SELECT * EXCLUDE (month, year, late_event, late_song) FROM matches WHERE NOT late_song
), actual AS (
    SELECT * EXCLUDE (month, year, late_event, late_song) FROM matches WHERE NOT late_event
)
SELECT 'missing' AS side, *, 1::BIGINT AS copies FROM (FROM expected EXCEPT FROM actual)
UNION ALL
SELECT 'surplus', *, 1 FROM (FROM actual EXCEPT FROM expected)
