SELECT floor(ts / 3600000)::BIGINT * 3600000 AS hour_start, level, count(*) AS plays,
       count(DISTINCT nullif(userId, '')) AS listeners,
       coalesce(sum(length) FILTER (isfinite(length) AND length > 0), 0) AS seconds
FROM plays
WHERE ts IS NOT NULL
GROUP BY ALL
