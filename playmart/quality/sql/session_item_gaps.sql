SELECT user_id, session_id, previous + 1 AS first_missing, item - 1 AS last_missing,
       item - previous - 1 AS missing_items
FROM (
    SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item,
           lag(itemInSession, 1, -1) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession)
               AS previous
    FROM activity_log
    WHERE userId <> '' AND sessionId IS NOT NULL AND itemInSession >= 0
)
WHERE item > previous + 1
