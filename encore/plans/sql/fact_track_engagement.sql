-- uses: warehouse
SELECT * FROM fact_track_engagement
