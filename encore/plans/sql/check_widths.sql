-- uses: feeds
SELECT 'track_catalog' AS table_name, load_batch AS load_batch, 'track_id' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(track_id, ' '))) AS INTEGER) AS max_chars
FROM track_catalog WHERE length(rtrim(track_id, ' ')) > 50 GROUP BY load_batch
UNION ALL
SELECT 'track_catalog' AS table_name, load_batch AS load_batch, 'album_id' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(album_id, ' '))) AS INTEGER) AS max_chars
FROM track_catalog WHERE length(rtrim(album_id, ' ')) > 50 GROUP BY load_batch
UNION ALL
SELECT 'track_catalog' AS table_name, load_batch AS load_batch, 'artist_id' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(artist_id, ' '))) AS INTEGER) AS max_chars
FROM track_catalog WHERE length(rtrim(artist_id, ' ')) > 50 GROUP BY load_batch
UNION ALL
SELECT 'track_catalog' AS table_name, load_batch AS load_batch, 'song_title' AS column_name, 100 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(song_title, ' '))) AS INTEGER) AS max_chars
FROM track_catalog WHERE length(rtrim(song_title, ' ')) > 100 GROUP BY load_batch
UNION ALL
SELECT 'track_catalog' AS table_name, load_batch AS load_batch, 'album_title' AS column_name, 100 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(album_title, ' '))) AS INTEGER) AS max_chars
FROM track_catalog WHERE length(rtrim(album_title, ' ')) > 100 GROUP BY load_batch
UNION ALL
SELECT 'track_catalog' AS table_name, load_batch AS load_batch, 'artist_name' AS column_name, 100 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(artist_name, ' '))) AS INTEGER) AS max_chars
FROM track_catalog WHERE length(rtrim(artist_name, ' ')) > 100 GROUP BY load_batch
UNION ALL
SELECT 'track_catalog' AS table_name, load_batch AS load_batch, 'genres' AS column_name, 100 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(genres, ' '))) AS INTEGER) AS max_chars
FROM track_catalog WHERE length(rtrim(genres, ' ')) > 100 GROUP BY load_batch
UNION ALL
SELECT 'listener_feed' AS table_name, load_batch AS load_batch, 'user_id' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(user_id, ' '))) AS INTEGER) AS max_chars
FROM listener_feed WHERE length(rtrim(user_id, ' ')) > 50 GROUP BY load_batch
UNION ALL
SELECT 'listener_feed' AS table_name, load_batch AS load_batch, 'username' AS column_name, 100 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(username, ' '))) AS INTEGER) AS max_chars
FROM listener_feed WHERE length(rtrim(username, ' ')) > 100 GROUP BY load_batch
UNION ALL
SELECT 'listener_feed' AS table_name, load_batch AS load_batch, 'gender' AS column_name, 1 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(gender, ' '))) AS INTEGER) AS max_chars
FROM listener_feed WHERE length(rtrim(gender, ' ')) > 1 GROUP BY load_batch
UNION ALL
SELECT 'listener_feed' AS table_name, load_batch AS load_batch, 'username' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(username, ' '))) AS INTEGER) AS max_chars
FROM listener_feed WHERE length(rtrim(username, ' ')) > 50 GROUP BY load_batch
UNION ALL
SELECT 'session_feed' AS table_name, load_batch AS load_batch, 'user_id' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(user_id, ' '))) AS INTEGER) AS max_chars
FROM session_feed WHERE length(rtrim(user_id, ' ')) > 50 GROUP BY load_batch
UNION ALL
SELECT 'session_feed' AS table_name, load_batch AS load_batch, 'track_id' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(track_id, ' '))) AS INTEGER) AS max_chars
FROM session_feed WHERE length(rtrim(track_id, ' ')) > 50 GROUP BY load_batch
UNION ALL
SELECT 'session_feed' AS table_name, load_batch AS load_batch, 'device' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(device, ' '))) AS INTEGER) AS max_chars
FROM session_feed WHERE length(rtrim(device, ' ')) > 50 GROUP BY load_batch
UNION ALL
SELECT 'country_feed' AS table_name, CAST(NULL AS INTEGER) AS load_batch, 'country' AS column_name, 50 AS width,
       count(*) AS n_rows, CAST(max(length(rtrim(country, ' '))) AS INTEGER) AS max_chars
FROM country_feed WHERE length(rtrim(country, ' ')) > 50 HAVING count(*) > 0
