SELECT * FROM feed_songplays
