WITH played AS (
    SELECT artist, song, length, count(*) AS plays,
           [trim(regexp_replace(lower(nfc_normalize(text)), '[ \t\r\n]+', ' ', 'g'), ' ')
            FOR text IN [artist, song]] AS folded
    FROM plays
    WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
    GROUP BY artist, song, length
), listed AS (
    SELECT song_id, duration,
           [trim(regexp_replace(lower(nfc_normalize(text)), '[ \t\r\n]+', ' ', 'g'), ' ')
            FOR text IN [artist_name, title]] AS folded
    FROM song_catalog
    WHERE song_id IS NOT NULL AND isfinite(duration)
)
SELECT artist, song, length, plays, song_id, abs(duration - length) AS seconds_off
FROM played LEFT JOIN listed ON played.folded = listed.folded AND abs(duration - length) <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY seconds_off, song_id) = 1
