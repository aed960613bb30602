, first_files AS (
    SELECT * FROM acc_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY load_batch) = 1
), credits AS (
    SELECT track_id, artist_id, min(load_batch) AS since FROM acc_cat WHERE artist_id IS NOT NULL GROUP BY ALL
)
SELECT s.load_batch, c.artist_id, CAST(date_trunc('month', s.start_session_time) AS DATE) AS play_month, count(*) AS plays,
       CAST(sum(s.listen_duration) AS BIGINT) AS total_duration,
       date_trunc('month', s.start_session_time) < make_date(2024, s.load_batch, 1) AS adjustment
FROM first_files s JOIN credits c ON c.track_id = s.track_id AND c.since <= s.load_batch
WHERE s.start_session_time IS NOT NULL GROUP BY ALL
