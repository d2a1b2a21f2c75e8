SELECT * FROM resolved_artists
