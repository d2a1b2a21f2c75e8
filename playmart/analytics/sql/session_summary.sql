SELECT user_id, session_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       first(page ORDER BY ts, itemInSession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, itemInSession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM user_events
WHERE session_id IS NOT NULL
GROUP BY ALL
