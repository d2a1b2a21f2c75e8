WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', epoch_ms(ts))::DATE AS week
    FROM user_events WHERE page = 'NextSong'
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(*) AS active, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_size
