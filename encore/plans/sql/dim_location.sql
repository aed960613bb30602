-- uses: warehouse
SELECT * FROM dim_location
