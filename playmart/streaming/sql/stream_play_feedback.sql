SELECT r.user_id, r.session_id, r.ts AS reaction_time, r.page AS reaction, play.ts AS play_time,
       play.artist, play.song
FROM user_events AS r
LEFT JOIN (FROM user_events
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS play
  ON play.user_id = r.user_id AND play.session_id = r.session_id
 AND play.ts BETWEEN r.ts - 600000 AND r.ts
WHERE r.page IN ('Like', 'Dislike') AND r.session_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY r.user_id, r.session_id, r.ts, r.page
                               ORDER BY play.ts DESC, play.artist DESC, play.song DESC)
