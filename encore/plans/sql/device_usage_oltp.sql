SELECT device, count(*) AS usage_count FROM listening_sessions
GROUP BY device ORDER BY usage_count DESC
