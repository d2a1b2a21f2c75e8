SELECT change.user_id, change.ts AS change_time, change.page, play.ts AS play_time, play.artist,
       play.song
FROM user_events AS change
LEFT JOIN (FROM user_events
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS play
  ON play.user_id = change.user_id AND play.ts <= change.ts
WHERE change.page IN ('Confirm Upgrade', 'Confirm Downgrade', 'Close Account')
QUALIFY 1 = row_number() OVER (PARTITION BY change.user_id, change.ts, change.page
                               ORDER BY play.ts DESC, play.artist DESC, play.song DESC)
