-- uses: feeds
SELECT session_id, count(*) AS n_rows, CAST(count(DISTINCT load_batch) AS INTEGER) AS n_files,
       min(load_batch) AS first_batch, max(load_batch) AS last_batch,
       CAST(count(DISTINCT (user_id, start_session_time, device, track_id, listen_duration,
                            location_id)) AS INTEGER) AS n_versions
FROM session_feed GROUP BY session_id HAVING count(*) >= 2
