, played AS (
    SELECT t.track_id, t.popularity, count(s.session_id) AS plays
    FROM tracks t LEFT JOIN listening_sessions s USING (track_id) GROUP BY ALL
), ranked AS (
    SELECT *, CASE WHEN popularity IS NOT NULL THEN rank() OVER (PARTITION BY popularity IS NULL ORDER BY popularity DESC) END AS popularity_rank,
           CASE WHEN popularity IS NOT NULL THEN rank() OVER (PARTITION BY popularity IS NULL ORDER BY plays DESC) END AS plays_rank,
           count(popularity) OVER () AS compared
    FROM played
)
SELECT track_id, popularity, plays, popularity_rank, plays_rank, popularity_rank - plays_rank AS drift,
       abs(popularity_rank - plays_rank) > compared / 2 AS stale
FROM ranked
