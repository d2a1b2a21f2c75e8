SELECT DISTINCT * EXCLUDE (late_event, late_song) FROM matches WHERE NOT late_song
