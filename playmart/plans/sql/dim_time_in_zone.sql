SELECT start_time, event_time, wall_clock::DATE AS local_date, hour(wall_clock)::INT AS hour,
       week(wall_clock)::INT AS week, (dayofweek(wall_clock) + 1)::INT AS weekday,
       date_diff('minute', event_time, wall_clock)::INT AS utc_offset_minutes
FROM (
    SELECT start_time, epoch_ms(start_time) AS event_time,
           timezone('America/New_York', timezone('UTC', epoch_ms(start_time))) AS wall_clock
    FROM time WHERE start_time IS NOT NULL
)
