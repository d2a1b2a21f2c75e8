SELECT file_path, selected, count(*) AS line_count,
       count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT blank AND doc IS NULL) AS broken_lines,
       count(*) FILTER (doc IS NOT NULL AND ts IS NULL) AS untimed_lines,
       count(*) FILTER (epoch_ms(ts)::DATE < name_date) AS late_lines,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM (
    SELECT *, try_cast(regexp_extract((doc -> 'ts')::TEXT, '^-?\d+$') AS BIGINT) AS ts,
           try_cast(regexp_extract(parse_filename(file_path), '^\d{4}-\d\d-\d\d') AS DATE)
               AS name_date
    FROM json_lines WHERE feed = 'log'
)
GROUP BY ALL
