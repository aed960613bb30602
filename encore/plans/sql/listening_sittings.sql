, plays AS (
    SELECT user_id, track_id, start_session_time AS s,
           start_session_time + to_seconds(greatest(coalesce(listen_duration, 0), 0)) AS e
    FROM listening_sessions WHERE user_id IS NOT NULL AND start_session_time IS NOT NULL
), marked AS (
    SELECT *, s > max(e) OVER earlier + INTERVAL 30 MINUTE AS opens FROM plays
    WINDOW earlier AS (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), grouped AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY s) AS sitting FROM marked
)
SELECT user_id, min(s) AS sitting_start, max(e) AS sitting_end, count(*) AS plays, count(DISTINCT track_id) AS tracks
FROM grouped GROUP BY user_id, sitting
