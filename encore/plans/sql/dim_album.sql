-- uses: warehouse
SELECT * FROM dim_album
