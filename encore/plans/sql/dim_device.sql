-- uses: warehouse
SELECT * FROM dim_device
