SELECT coalesce(nullif(trim(regexp_extract(userAgent, '\(([^;)]*)[;)]', 1), ' '), ''), 'unknown')
           AS platform,
       level, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT userId) FILTER (page = 'NextSong' AND userId <> '') AS listeners
FROM (SELECT DISTINCT * FROM activity_log)
GROUP BY ALL
