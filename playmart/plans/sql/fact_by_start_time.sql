SELECT * EXCLUDE (month, year) FROM songplays
