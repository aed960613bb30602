-- uses: warehouse
SELECT * FROM dim_track
