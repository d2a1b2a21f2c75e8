WITH used AS (
    SELECT user_id, ts, level, epoch_ms(ts)::DATE AS day,
           page IS NOT DISTINCT FROM 'Close Account' AS closes
    FROM user_events
    WHERE level IS NOT NULL OR page = 'Close Account'
), states AS (
    SELECT days.day, user_id,
           last(state ORDER BY ts, closes, level NULLS FIRST) AS now,
           last(state ORDER BY ts, closes, level NULLS FIRST) FILTER (e.day < days.day) AS before
    FROM (SELECT DISTINCT day FROM used) AS days
    JOIN (SELECT *, if(closes, 'closed', if(level = 'paid', 'paid', 'other')) AS state
          FROM used) AS e ON e.day <= days.day
    GROUP BY days.day, user_id
)
SELECT day,
       count(*) FILTER (now = 'paid') AS paying,
       count(*) FILTER (before IS NULL AND now = 'paid') AS joined,
       count(*) FILTER (before <> 'paid' AND now = 'paid') AS upgraded,
       count(*) FILTER (before = 'paid' AND now = 'other') AS downgraded,
       count(*) FILTER (before = 'paid' AND now = 'closed') AS closed
FROM states
GROUP BY day
