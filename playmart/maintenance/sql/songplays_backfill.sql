SELECT * EXCLUDE (late_event, late_song) FROM matches WHERE late_song AND NOT late_event
EXCEPT
SELECT * FROM songplays
