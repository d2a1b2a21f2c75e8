WITH latest AS (
    SELECT stage, userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
           ts AS last_seen
    FROM (SELECT 'before' AS stage, * FROM activity_log
          UNION ALL SELECT 'after', * FROM activity_log
          UNION ALL SELECT 'after', * FROM activity_delta)
    WHERE userId <> '' AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stage, userId
        ORDER BY ts DESC, level DESC NULLS LAST, lastName DESC NULLS LAST,
                 firstName DESC NULLS LAST, gender DESC NULLS LAST)
), stored AS (
    SELECT * EXCLUDE (stage) FROM latest WHERE stage = 'before'
), final AS (
    SELECT * EXCLUDE (stage) FROM latest WHERE stage = 'after'
)
SELECT *, CASE WHEN user_id NOT IN (SELECT user_id FROM stored) THEN 'inserted'
               WHEN user_id IN (SELECT user_id FROM (FROM final EXCEPT FROM stored)) THEN 'updated'
               ELSE 'unchanged' END AS change
FROM final
