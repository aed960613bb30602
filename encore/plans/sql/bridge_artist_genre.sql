-- uses: warehouse
SELECT * FROM bridge_artist_genre
