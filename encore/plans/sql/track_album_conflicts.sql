SELECT track_id, CAST(count(DISTINCT album_id) AS INTEGER) AS n_albums,
       min(album_id) AS chosen_album_id
FROM track_albums GROUP BY track_id HAVING count(DISTINCT album_id) >= 2
