SELECT listen_date, CAST(rank AS INTEGER) AS rank, track_id, plays FROM (
    SELECT listen_date, track_id, plays,
           row_number() OVER (PARTITION BY listen_date ORDER BY plays DESC, track_id ASC) AS rank
    FROM (SELECT CAST(start_session_time AS DATE) AS listen_date, track_id, count(*) AS plays
          FROM listening_sessions WHERE track_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
