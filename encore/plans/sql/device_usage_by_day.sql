SELECT CAST(start_session_time AS DATE) AS listen_date, device, count(*) AS plays,
       CAST(sum(listen_duration) AS BIGINT) AS total_duration
FROM listening_sessions GROUP BY 1, 2
