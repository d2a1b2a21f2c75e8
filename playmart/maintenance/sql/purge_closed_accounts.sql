WITH closed AS (
    SELECT DISTINCT userId AS closed_id FROM activity_log
    WHERE page = 'Close Account' AND userId <> ''
)
SELECT 'users' AS table_name, count(*) AS rows_before, count(*) - count(closed_id) AS rows_after,
       count(DISTINCT closed_id) AS accounts_removed
FROM users LEFT JOIN closed ON userid = closed_id
UNION ALL
SELECT 'songplays', count(*), count(*) - count(closed_id), count(DISTINCT closed_id)
FROM songplays LEFT JOIN closed ON user_id = closed_id
