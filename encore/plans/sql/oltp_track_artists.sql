SELECT * FROM track_artists
