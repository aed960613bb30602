, played AS (
    -- listening time of each known track
    SELECT track_id, sum(listen_duration) AS seconds
    FROM listening_sessions WHERE track_id IN (SELECT track_id FROM tracks) GROUP BY track_id
), credited AS (
    -- a track counts for a genre once for each of its artists who has the genre
    SELECT track_id, genre_id, count(*) AS times
    FROM track_artists JOIN artist_genres USING (artist_id) GROUP BY track_id, genre_id
)
SELECT genre_id AS genre_name, CAST(sum(seconds * times) AS BIGINT) AS total_duration
FROM played JOIN credited USING (track_id)
GROUP BY genre_id
ORDER BY total_duration DESC NULLS FIRST
