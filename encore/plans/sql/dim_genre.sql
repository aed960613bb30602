-- uses: warehouse
SELECT * FROM dim_genre
