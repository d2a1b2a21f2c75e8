WITH changes AS (
    SELECT user_id, level, ts
    FROM (SELECT user_id, ts, max(level) AS level FROM user_events GROUP BY ALL)
    WHERE level IS NOT NULL
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER in_order)::INT AS version, level, ts AS valid_from,
       lead(ts) OVER in_order AS valid_to, lead(ts) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts)
