-- uses: warehouse
SELECT g.genre_name, CAST(sum(f.listen_duration) AS BIGINT) AS total_duration
FROM fact_listens f
JOIN dim_track t ON t.track_id = f.track_id
JOIN dim_album al ON al.album_id = t.album_id
JOIN dim_artist ar ON ar.artist_id = al.artist_id
JOIN bridge_artist_genre b ON b.artist_id = ar.artist_id
JOIN dim_genre g ON g.genre_id = b.genre_id
GROUP BY g.genre_name ORDER BY total_duration DESC NULLS FIRST
