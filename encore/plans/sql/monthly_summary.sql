SELECT CAST(month(start_session_time) AS INTEGER) AS month, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks,
       CAST(sum(listen_duration) AS BIGINT) AS total_duration
FROM listening_sessions WHERE start_session_time IS NOT NULL GROUP BY 1
