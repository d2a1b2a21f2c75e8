SELECT plays.*, time.* EXCLUDE (start_time), ts / 1000 AS epoch_seconds, epoch_ms(ts)::DATE AS date
FROM plays JOIN time ON ts IS NOT DISTINCT FROM start_time
