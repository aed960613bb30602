, plays AS (
    SELECT user_id, device, location_id, start_session_time AS s, start_session_time + to_seconds(listen_duration) AS e
    FROM listening_sessions WHERE user_id IS NOT NULL AND start_session_time IS NOT NULL AND listen_duration > 0
), running AS (
    SELECT a.user_id, a.s AS moment, b.device, b.location_id, b.s, b.e
    FROM (SELECT DISTINCT user_id, s FROM plays) a JOIN plays b ON b.user_id = a.user_id AND b.s <= a.s AND b.e > a.s
), counted AS (
    SELECT user_id, count(*) AS peak_plays, moment AS peak_start, count(DISTINCT device) AS devices,
           count(DISTINCT location_id) AS locations
    FROM running GROUP BY user_id, moment
)
SELECT * FROM counted WHERE peak_plays > 1
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_plays DESC, peak_start) = 1
