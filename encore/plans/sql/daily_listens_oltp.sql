SELECT track_id, CAST(start_session_time AS DATE) AS listen_date, count(*) AS listen_count
FROM listening_sessions
GROUP BY track_id, CAST(start_session_time AS DATE)
ORDER BY listen_date ASC NULLS LAST, listen_count DESC
