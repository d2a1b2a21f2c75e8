WITH lines AS (
    -- A mistyped value leaves the line a valid object, and such a line is stored.
    SELECT * EXCLUDE (bad_line),
           coalesce(regexp_matches(bad_line, '^\s*\{') AND json_valid(bad_line), true) AS is_object
    FROM log_records
)
SELECT 'stored' AS outcome, epoch_ms(ts)::DATE AS day, count(*) AS records,
       count(*) FILTER (page = 'NextSong') AS plays
FROM (SELECT DISTINCT * FROM lines WHERE is_object)
GROUP BY day
UNION ALL
SELECT 'quarantined', NULL, count(*), 0 FROM lines WHERE NOT is_object
