, audience AS (
    SELECT DISTINCT a.artist_id, s.user_id FROM listening_sessions s JOIN track_artists a USING (track_id)
    WHERE s.user_id IS NOT NULL AND a.artist_id IS NOT NULL
), sizes AS (
    SELECT artist_id, count(*) AS n FROM audience GROUP BY artist_id
), met AS (
    SELECT x.artist_id, y.artist_id AS related_artist_id, count(*) AS shared_listeners
    FROM audience x JOIN audience y ON x.user_id = y.user_id AND x.artist_id <> y.artist_id GROUP BY ALL
), scored AS (
    SELECT met.*, shared_listeners / (a.n + b.n - shared_listeners) AS similarity
    FROM met JOIN sizes a ON a.artist_id = met.artist_id JOIN sizes b ON b.artist_id = related_artist_id
)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id) AS rank,
       related_artist_id, shared_listeners, similarity
FROM scored QUALIFY rank <= 10
