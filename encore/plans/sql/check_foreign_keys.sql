-- uses: feeds
SELECT 'listener_feed' AS child_table, 'location' AS child_column, load_batch,
       CAST(location AS VARCHAR) AS value, count(*) AS n_rows
FROM listener_feed u WHERE location IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_feed c WHERE c.location_id = u.location)
GROUP BY load_batch, location
UNION ALL
SELECT 'session_feed', 'user_id', load_batch, user_id, count(*)
FROM session_feed s WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listener_feed u WHERE u.user_id = s.user_id)
GROUP BY load_batch, user_id
UNION ALL
SELECT 'session_feed', 'track_id', load_batch, track_id, count(*)
FROM session_feed s WHERE track_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM track_catalog c WHERE c.track_id = s.track_id)
GROUP BY load_batch, track_id
UNION ALL
SELECT 'session_feed', 'location_id', load_batch, CAST(location_id AS VARCHAR), count(*)
FROM session_feed s WHERE location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_feed c WHERE c.location_id = s.location_id)
GROUP BY load_batch, location_id
