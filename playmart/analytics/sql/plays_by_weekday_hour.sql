SELECT *, plays / sum(plays) OVER (PARTITION BY level) AS share
FROM (
    SELECT level, (dayofweek(epoch_ms(ts)) + 1)::INT AS weekday, hour(epoch_ms(ts))::INT AS hour,
           count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners
    FROM plays WHERE ts IS NOT NULL GROUP BY ALL
)
