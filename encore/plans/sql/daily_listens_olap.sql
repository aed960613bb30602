-- uses: warehouse
SELECT f.track_id, d.year, d.month, d.day, f.total_listens
FROM fact_track_engagement f JOIN dim_date d ON d.date_key = f.date_key
ORDER BY d.year, d.month, d.day
