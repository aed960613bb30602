-- uses: warehouse
SELECT count(DISTINCT track_id) AS unique_tracks_count FROM fact_track_engagement
