SELECT songplays.* REPLACE (time.month AS month, time.year AS year), hour, day, week, weekday
FROM songplays JOIN time USING (start_time)
WHERE time.year = 2020 AND time.month = 12
