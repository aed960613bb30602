SELECT ta.album_id, CAST(count(DISTINCT tr.artist_id) AS INTEGER) AS n_artists,
       min(tr.artist_id) AS chosen_artist_id
FROM track_albums ta JOIN track_artists tr ON tr.track_id = ta.track_id
GROUP BY ta.album_id HAVING count(DISTINCT tr.artist_id) >= 2
