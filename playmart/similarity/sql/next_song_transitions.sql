SELECT song_id,
       (row_number() OVER (PARTITION BY song_id ORDER BY transitions DESC, next_song_id))::INT
           AS position,
       next_song_id, transitions,
       transitions / sum(transitions) OVER (PARTITION BY song_id) AS probability
FROM transitions
QUALIFY position <= 3
