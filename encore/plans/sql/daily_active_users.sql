SELECT CAST(start_session_time AS DATE) AS listen_date, count(DISTINCT user_id) AS active_users,
       count(*) AS plays
FROM listening_sessions WHERE start_session_time IS NOT NULL GROUP BY 1
