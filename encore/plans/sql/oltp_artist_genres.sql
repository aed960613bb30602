SELECT * FROM artist_genres
