-- uses: feeds
SELECT 'track_catalog' AS table_name, 'track_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE track_id IS NULL) AS n_null,
       count(*) FILTER (WHERE track_id = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(track_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT track_id) AS n_distinct,
       CAST(max(length(track_id)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'song_title' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE song_title IS NULL) AS n_null,
       count(*) FILTER (WHERE song_title = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(song_title, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT song_title) AS n_distinct,
       CAST(max(length(song_title)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'album_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE album_id IS NULL) AS n_null,
       count(*) FILTER (WHERE album_id = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(album_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT album_id) AS n_distinct,
       CAST(max(length(album_id)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'release_date_x' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE release_date_x IS NULL) AS n_null,
       count(*) FILTER (WHERE release_date_x = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(release_date_x, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT release_date_x) AS n_distinct,
       CAST(max(length(release_date_x)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'popularity' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE popularity IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT popularity) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'duration_ms' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE duration_ms IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT duration_ms) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'album_title' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE album_title IS NULL) AS n_null,
       count(*) FILTER (WHERE album_title = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(album_title, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT album_title) AS n_distinct,
       CAST(max(length(album_title)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'artist_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE artist_id IS NULL) AS n_null,
       count(*) FILTER (WHERE artist_id = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(artist_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT artist_id) AS n_distinct,
       CAST(max(length(artist_id)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'release_date_y' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE release_date_y IS NULL) AS n_null,
       count(*) FILTER (WHERE release_date_y = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(release_date_y, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT release_date_y) AS n_distinct,
       CAST(max(length(release_date_y)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'artist_name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE artist_name IS NULL) AS n_null,
       count(*) FILTER (WHERE artist_name = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(artist_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT artist_name) AS n_distinct,
       CAST(max(length(artist_name)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'genres' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE genres IS NULL) AS n_null,
       count(*) FILTER (WHERE genres = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(genres, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT genres) AS n_distinct,
       CAST(max(length(genres)) AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'track_catalog' AS table_name, 'load_batch' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE load_batch IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT load_batch) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM track_catalog
UNION ALL
SELECT 'listener_feed' AS table_name, 'user_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS n_null,
       count(*) FILTER (WHERE user_id = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(user_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT user_id) AS n_distinct,
       CAST(max(length(user_id)) AS INTEGER) AS max_chars
FROM listener_feed
UNION ALL
SELECT 'listener_feed' AS table_name, 'username' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE username IS NULL) AS n_null,
       count(*) FILTER (WHERE username = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(username, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT username) AS n_distinct,
       CAST(max(length(username)) AS INTEGER) AS max_chars
FROM listener_feed
UNION ALL
SELECT 'listener_feed' AS table_name, 'gender' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE gender IS NULL) AS n_null,
       count(*) FILTER (WHERE gender = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(gender, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT gender) AS n_distinct,
       CAST(max(length(gender)) AS INTEGER) AS max_chars
FROM listener_feed
UNION ALL
SELECT 'listener_feed' AS table_name, 'birthdate' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE birthdate IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT birthdate) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM listener_feed
UNION ALL
SELECT 'listener_feed' AS table_name, 'location' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE location IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT location) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM listener_feed
UNION ALL
SELECT 'listener_feed' AS table_name, 'load_batch' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE load_batch IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT load_batch) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM listener_feed
UNION ALL
SELECT 'session_feed' AS table_name, 'session_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE session_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT session_id) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM session_feed
UNION ALL
SELECT 'session_feed' AS table_name, 'user_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS n_null,
       count(*) FILTER (WHERE user_id = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(user_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT user_id) AS n_distinct,
       CAST(max(length(user_id)) AS INTEGER) AS max_chars
FROM session_feed
UNION ALL
SELECT 'session_feed' AS table_name, 'start_session_time' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE start_session_time IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT start_session_time) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM session_feed
UNION ALL
SELECT 'session_feed' AS table_name, 'device' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE device IS NULL) AS n_null,
       count(*) FILTER (WHERE device = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(device, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT device) AS n_distinct,
       CAST(max(length(device)) AS INTEGER) AS max_chars
FROM session_feed
UNION ALL
SELECT 'session_feed' AS table_name, 'track_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE track_id IS NULL) AS n_null,
       count(*) FILTER (WHERE track_id = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(track_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT track_id) AS n_distinct,
       CAST(max(length(track_id)) AS INTEGER) AS max_chars
FROM session_feed
UNION ALL
SELECT 'session_feed' AS table_name, 'listen_duration' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE listen_duration IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT listen_duration) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM session_feed
UNION ALL
SELECT 'session_feed' AS table_name, 'location_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE location_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT location_id) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM session_feed
UNION ALL
SELECT 'session_feed' AS table_name, 'load_batch' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE load_batch IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT load_batch) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM session_feed
UNION ALL
SELECT 'country_feed' AS table_name, 'location_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE location_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_empty,
       CAST(NULL AS BIGINT) AS n_blank,
       count(DISTINCT location_id) AS n_distinct,
       CAST(NULL AS INTEGER) AS max_chars
FROM country_feed
UNION ALL
SELECT 'country_feed' AS table_name, 'country' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE country IS NULL) AS n_null,
       count(*) FILTER (WHERE country = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(country, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(DISTINCT country) AS n_distinct,
       CAST(max(length(country)) AS INTEGER) AS max_chars
FROM country_feed
