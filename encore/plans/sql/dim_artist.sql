-- uses: warehouse
SELECT * FROM dim_artist
