-- uses: feeds
SELECT 'track_catalog' AS table_name, load_batch, track_id AS key_value, count(*) AS n_rows
FROM track_catalog GROUP BY load_batch, track_id HAVING track_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'listener_feed', load_batch, user_id, count(*)
FROM listener_feed GROUP BY load_batch, user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'session_feed', load_batch, CAST(session_id AS VARCHAR), count(*)
FROM session_feed GROUP BY load_batch, session_id HAVING session_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'country_feed', CAST(NULL AS INTEGER), CAST(location_id AS VARCHAR), count(*)
FROM country_feed GROUP BY location_id HAVING location_id IS NULL OR count(*) > 1
