SELECT s.location_id, l.country, count(*) AS plays,
       CAST(sum(s.listen_duration) AS BIGINT) AS total_duration,
       count(DISTINCT s.user_id) AS listeners
FROM listening_sessions s LEFT JOIN locations l ON l.location_id = s.location_id
GROUP BY s.location_id, l.country
