, per_device AS (
    SELECT user_id, device, count(*) AS n FROM listening_sessions
    WHERE user_id IS NOT NULL AND device IS NOT NULL GROUP BY user_id, device
),
favourite AS (
    SELECT user_id, device FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, device) AS rn
        FROM per_device)
    WHERE rn = 1
)
SELECT s.user_id, count(*) AS plays, CAST(sum(s.listen_duration) AS BIGINT) AS total_duration,
       count(DISTINCT s.track_id) AS tracks, f.device AS favourite_device,
       min(s.start_session_time) AS first_play, max(s.start_session_time) AS last_play
FROM listening_sessions s LEFT JOIN favourite f ON f.user_id = s.user_id
WHERE s.user_id IS NOT NULL
GROUP BY s.user_id, f.device
