SELECT CAST(ls.start_session_time AS DATE) AS listen_date, ag.genre_id AS genre_name,
       CAST(sum(ls.listen_duration) AS BIGINT) AS total_duration, count(*) AS plays
FROM listening_sessions ls
JOIN tracks t ON ls.track_id = t.track_id
JOIN track_artists ta ON t.track_id = ta.track_id
JOIN artist_genres ag ON ta.artist_id = ag.artist_id
GROUP BY 1, 2
