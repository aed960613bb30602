, per_track AS (
    SELECT track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           CAST(sum(listen_duration) AS BIGINT) AS total_duration,
           count(listen_duration) AS timed
    FROM listening_sessions WHERE track_id IS NOT NULL GROUP BY track_id
)
SELECT t.track_id, t.popularity, CAST(coalesce(p.plays, 0) AS BIGINT) AS plays,
       CAST(coalesce(p.listeners, 0) AS BIGINT) AS listeners, p.total_duration,
       CAST(CASE WHEN t.duration_ms > 0 AND p.timed > 0
                 THEN sign(p.total_duration)
                      * ((2 * abs(p.total_duration * 1000000) + p.timed * t.duration_ms)
                         // (2 * p.timed * t.duration_ms)) END AS BIGINT) AS completion_permille
FROM tracks t LEFT JOIN per_track p ON p.track_id = t.track_id
