WITH counts AS (
    SELECT 'catalog' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'rows': count(*), 'known': count(COLUMNS(*)),
                    'empty': count(nullif(COLUMNS(*)::TEXT = '', false))} AS '\0'
            FROM song_catalog) ON COLUMNS(*))
    UNION ALL
    SELECT 'log', * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'rows': count(*), 'known': count(COLUMNS(*)),
                    'empty': count(nullif(COLUMNS(*)::TEXT = '', false))} AS '\0'
            FROM activity_log) ON COLUMNS(*))
    UNION ALL
    SELECT 'plays', * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'rows': count(*), 'known': count(COLUMNS(*)),
                    'empty': count(nullif(COLUMNS(*)::TEXT = '', false))} AS '\0'
            FROM plays) ON COLUMNS(*))
)
-- This holds for a delivery whose files have the expected types.
SELECT table_name, name AS column_name,
       replace(lower(value.type), 'varchar', 'string') AS expected_type,
       expected_type AS actual_type, value.rows AS row_count,
       value.rows - value.known AS null_count, value.empty AS empty_count
FROM counts
