-- uses: warehouse
SELECT * FROM dim_date
