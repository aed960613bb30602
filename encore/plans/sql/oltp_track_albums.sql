SELECT * FROM track_albums
