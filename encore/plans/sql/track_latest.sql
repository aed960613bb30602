SELECT track_id, song_title, popularity, duration_ms, album_id, artist_id, artist_name, genres,
       load_batch
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY load_batch DESC) AS rn
      FROM acc_cat)
WHERE rn = 1
