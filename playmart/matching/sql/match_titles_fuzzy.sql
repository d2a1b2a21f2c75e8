WITH candidates AS (
    SELECT artist, song, song_id, title, plays,
           regexp_extract_all(lower(song), '(?s).') AS typed,
           regexp_extract_all(lower(title), '(?s).') AS listed,
           list_distinct(typed || listed) AS letters
    FROM (SELECT artist, song, count(*) AS plays
          FROM plays ANTI JOIN song_catalog ON artist = artist_name AND song = title
          GROUP BY ALL)
    JOIN song_catalog ON artist = artist_name
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
)
-- DuckDB counts edits in bytes, so each code point is first given a one-byte stand-in.
SELECT artist, song, song_id, title,
       levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN typed], ''),
                   array_to_string([chr(list_position(letters, c)) FOR c IN listed], ''))::INT
           AS distance,
       plays
FROM candidates
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1
