, active AS (
    SELECT DISTINCT user_id, date_trunc('month', start_session_time)::DATE AS month_start
    FROM listening_sessions WHERE user_id IS NOT NULL AND start_session_time IS NOT NULL
)
SELECT a.month_start, count(*) AS listeners, count(b.user_id) AS retained,
       round(count(b.user_id) / count(*), 6) AS retention
FROM active a
LEFT JOIN active b ON b.user_id = a.user_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
GROUP BY a.month_start
