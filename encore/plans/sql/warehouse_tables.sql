-- Continuation of the normalised-table prelude: the warehouse after one load into empty
-- targets, written directly from the warehouse rules. Surrogate numbers are left out because
-- their values are open; the listen fact keeps the session's user_id instead of user_sk.
,
dim_artist AS (SELECT artist_id, artist_name FROM artists),
dim_genre AS (SELECT genre_name AS genre_id, genre_name FROM genres),
bridge_artist_genre AS (SELECT artist_id, genre_id FROM artist_genres),
album_choice AS (
    SELECT ta.album_id, min(tr.artist_id) AS artist_id
    FROM track_albums ta JOIN track_artists tr ON tr.track_id = ta.track_id
    GROUP BY ta.album_id
),
dim_album AS (
    SELECT a.album_id, a.album_title, a.release_date, c.artist_id
    FROM albums a JOIN album_choice c ON c.album_id = a.album_id
),
track_choice AS (SELECT track_id, min(album_id) AS album_id FROM track_albums GROUP BY track_id),
dim_track AS (
    SELECT t.track_id, t.song_title, t.popularity, t.duration_ms, c.album_id
    FROM tracks t JOIN track_choice c ON c.track_id = t.track_id
),
dim_location AS (SELECT location_id, country FROM locations),
dim_device AS (
    SELECT CAST(row_number() OVER (ORDER BY device_type ASC NULLS LAST) AS INTEGER) AS device_id,
           device_type
    FROM (SELECT DISTINCT device AS device_type FROM listening_sessions)
),
dim_date AS (
    SELECT DISTINCT
           CAST(year(start_session_time) * 10000 + month(start_session_time) * 100
                + day(start_session_time) AS INTEGER) AS date_key,
           CAST(year(start_session_time) AS INTEGER) AS year,
           CAST(month(start_session_time) AS INTEGER) AS month,
           CAST(day(start_session_time) AS INTEGER) AS day
    FROM listening_sessions WHERE start_session_time IS NOT NULL
),
fact_listens AS (
    SELECT ls.user_id, ls.track_id,
           CAST(year(ls.start_session_time) * 10000 + month(ls.start_session_time) * 100
                + day(ls.start_session_time) AS INTEGER) AS date_key,
           d.device_id, ls.location_id, ls.listen_duration
    FROM listening_sessions ls
    JOIN users u ON u.user_id = ls.user_id
    JOIN dim_device d ON d.device_type = ls.device
    JOIN dim_location l ON l.location_id = ls.location_id
),
fact_track_engagement AS (
    SELECT ls.track_id,
           CAST(year(ls.start_session_time) * 10000 + month(ls.start_session_time) * 100
                + day(ls.start_session_time) AS INTEGER) AS date_key,
           CAST(count(*) AS INTEGER) AS total_listens,
           CAST(CASE WHEN count(ls.listen_duration) = 0 THEN NULL
                     ELSE sign(sum(ls.listen_duration))
                          * ((2 * abs(sum(ls.listen_duration)) + count(ls.listen_duration))
                             // (2 * count(ls.listen_duration))) END AS INTEGER)
               AS avg_listen_duration,
           CAST(sum(ls.listen_duration) AS BIGINT) AS total_listen_duration,
           CAST(count(DISTINCT ls.user_id) AS INTEGER) AS unique_users,
           CAST(2024 - year(a.release_date) AS INTEGER) AS track_age_in_2024,
           ls.location_id, d.device_id
    FROM listening_sessions ls
    JOIN dim_device d ON d.device_type = ls.device
    JOIN track_choice c ON c.track_id = ls.track_id
    LEFT JOIN albums a ON a.album_id = c.album_id
    WHERE ls.location_id IS NOT NULL AND ls.start_session_time IS NOT NULL
    GROUP BY 1, 2, a.release_date, ls.location_id, d.device_id
)
