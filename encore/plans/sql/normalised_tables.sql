-- Prelude of common table expressions: which feed files are accepted, and the ten normalised
-- tables built from them, written directly from the loading rules over the raw feed tables
-- (track_catalog, listener_feed, session_feed, country_feed). Each report query appends its
-- own final SELECT to this prelude.
WITH
issues AS (
    SELECT 'track_catalog' AS feed, load_batch, 'null_key' AS reason,
           count(*) FILTER (WHERE track_id IS NULL) AS n_rows
    FROM track_catalog GROUP BY load_batch
    UNION ALL
    SELECT 'track_catalog', load_batch, 'too_wide',
           count(*) FILTER (WHERE length(rtrim(track_id, ' ')) > 50
                               OR length(rtrim(album_id, ' ')) > 50
                               OR length(rtrim(artist_id, ' ')) > 50
                               OR length(rtrim(song_title, ' ')) > 100
                               OR length(rtrim(album_title, ' ')) > 100
                               OR length(rtrim(artist_name, ' ')) > 100
                               OR length(rtrim(genres, ' ')) > 100)
    FROM track_catalog GROUP BY load_batch
    UNION ALL
    SELECT 'track_catalog', load_batch, 'bad_date',
           count(*) FILTER (WHERE regexp_full_match(release_date_y, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND substr(release_date_y, 1, 4) <> '0000'
                               AND try_strptime(release_date_y, '%Y-%m-%d') IS NULL)
    FROM track_catalog GROUP BY load_batch
    UNION ALL
    SELECT 'track_catalog', load_batch, 'repeated_key', sum(n)
    FROM (SELECT load_batch, track_id, count(*) AS n FROM track_catalog
          WHERE track_id IS NOT NULL GROUP BY load_batch, track_id HAVING count(*) > 1)
    GROUP BY load_batch
    UNION ALL
    SELECT 'listener_feed', load_batch, 'null_key', count(*) FILTER (WHERE user_id IS NULL)
    FROM listener_feed GROUP BY load_batch
    UNION ALL
    SELECT 'listener_feed', load_batch, 'too_wide',
           count(*) FILTER (WHERE length(rtrim(user_id, ' ')) > 50
                               OR length(rtrim(username, ' ')) > 100
                               OR length(rtrim(gender, ' ')) > 1)
    FROM listener_feed GROUP BY load_batch
    UNION ALL
    SELECT 'listener_feed', load_batch, 'repeated_key', sum(n)
    FROM (SELECT load_batch, user_id, count(*) AS n FROM listener_feed
          WHERE user_id IS NOT NULL GROUP BY load_batch, user_id HAVING count(*) > 1)
    GROUP BY load_batch
    UNION ALL
    SELECT 'session_feed', load_batch, 'null_key', count(*) FILTER (WHERE session_id IS NULL)
    FROM session_feed GROUP BY load_batch
    UNION ALL
    SELECT 'session_feed', load_batch, 'too_wide',
           count(*) FILTER (WHERE length(rtrim(user_id, ' ')) > 50
                               OR length(rtrim(track_id, ' ')) > 50
                               OR length(rtrim(device, ' ')) > 50)
    FROM session_feed GROUP BY load_batch
    UNION ALL
    SELECT 'session_feed', load_batch, 'repeated_key', sum(n)
    FROM (SELECT load_batch, session_id, count(*) AS n FROM session_feed
          WHERE session_id IS NOT NULL GROUP BY load_batch, session_id HAVING count(*) > 1)
    GROUP BY load_batch
    UNION ALL
    SELECT 'country_feed', CAST(NULL AS INTEGER), 'null_key',
           count(*) FILTER (WHERE location_id IS NULL) FROM country_feed
    UNION ALL
    SELECT 'country_feed', CAST(NULL AS INTEGER), 'too_wide',
           count(*) FILTER (WHERE length(rtrim(country, ' ')) > 50) FROM country_feed
    UNION ALL
    SELECT 'country_feed', CAST(NULL AS INTEGER), 'repeated_key', sum(n)
    FROM (SELECT location_id, count(*) AS n FROM country_feed WHERE location_id IS NOT NULL
          GROUP BY location_id HAVING count(*) > 1)
),
bad_own AS (
    SELECT feed, load_batch FROM issues WHERE n_rows > 0
),
loc AS (
    SELECT location_id, country FROM country_feed
    WHERE NOT EXISTS (SELECT 1 FROM bad_own WHERE feed = 'country_feed')
),
user_orphans AS (
    SELECT 'listener_feed' AS feed, u.load_batch, 'missing_parent' AS reason, count(*) AS n_rows
    FROM listener_feed u
    WHERE NOT EXISTS (SELECT 1 FROM bad_own b WHERE b.feed = 'listener_feed'
                                               AND b.load_batch = u.load_batch)
      AND u.location IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM loc WHERE loc.location_id = u.location)
    GROUP BY u.load_batch
),
acc_cat AS (
    SELECT * FROM track_catalog c
    WHERE NOT EXISTS (SELECT 1 FROM bad_own b WHERE b.feed = 'track_catalog'
                                               AND b.load_batch = c.load_batch)
),
acc_users AS (
    SELECT * FROM listener_feed u
    WHERE NOT EXISTS (SELECT 1 FROM bad_own b WHERE b.feed = 'listener_feed'
                                               AND b.load_batch = u.load_batch)
      AND NOT EXISTS (SELECT 1 FROM user_orphans o WHERE o.load_batch = u.load_batch)
),
user_first AS (SELECT user_id, min(load_batch) AS b FROM acc_users GROUP BY user_id),
track_first AS (SELECT track_id, min(load_batch) AS b FROM acc_cat GROUP BY track_id),
session_orphans AS (
    SELECT 'session_feed' AS feed, s.load_batch, 'missing_parent' AS reason, count(*) AS n_rows
    FROM session_feed s
    LEFT JOIN user_first uf ON uf.user_id = s.user_id
    LEFT JOIN track_first tf ON tf.track_id = s.track_id
    WHERE NOT EXISTS (SELECT 1 FROM bad_own b WHERE b.feed = 'session_feed'
                                               AND b.load_batch = s.load_batch)
      AND ((s.user_id IS NOT NULL AND (uf.b IS NULL OR uf.b > s.load_batch))
        OR (s.track_id IS NOT NULL AND (tf.b IS NULL OR tf.b > s.load_batch))
        OR (s.location_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM loc WHERE loc.location_id = s.location_id)))
    GROUP BY s.load_batch
),
rejected AS (
    SELECT feed, load_batch, reason, CAST(n_rows AS BIGINT) AS n_rows FROM issues WHERE n_rows > 0
    UNION ALL SELECT feed, load_batch, reason, CAST(n_rows AS BIGINT) FROM user_orphans
    UNION ALL SELECT feed, load_batch, reason, CAST(n_rows AS BIGINT) FROM session_orphans
),
acc_sessions AS (
    SELECT * FROM session_feed s
    WHERE NOT EXISTS (SELECT 1 FROM rejected r WHERE r.feed = 'session_feed'
                                                AND r.load_batch = s.load_batch)
),
release AS (
    SELECT *,
           CASE WHEN regexp_full_match(release_date_y, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND substr(release_date_y, 1, 4) <> '0000'
                THEN CAST(try_strptime(release_date_y, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(release_date_y, '[0-9]{4}') AND release_date_y <> '0000'
                THEN make_date(CAST(release_date_y AS INTEGER), 1, 1)
           END AS release_date
    FROM acc_cat
),
tracks AS (
    SELECT track_id, song_title, popularity, duration_ms FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY load_batch) AS rn FROM acc_cat)
    WHERE rn = 1
),
artists AS (
    SELECT artist_id, artist_name FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id
                                     ORDER BY load_batch, artist_name ASC NULLS LAST) AS rn
        FROM acc_cat)
    WHERE rn = 1
),
albums AS (
    SELECT album_id, album_title, release_date FROM (
        SELECT *, row_number() OVER (PARTITION BY album_id
                                     ORDER BY load_batch, album_title ASC NULLS LAST,
                                              release_date ASC NULLS LAST) AS rn
        FROM release)
    WHERE rn = 1
),
genre_items AS (
    SELECT artist_id, track_id, trim(item, ' ') AS genre FROM (
        SELECT artist_id, track_id, unnest(string_split(genres, ',')) AS item FROM acc_cat
        WHERE genres IS NOT NULL AND trim(genres, ' ') <> '')
    WHERE trim(item, ' ') <> ''
),
genres AS (SELECT DISTINCT genre AS genre_name FROM genre_items),
artist_genres AS (SELECT DISTINCT artist_id, genre AS genre_id FROM genre_items),
track_artists AS (SELECT DISTINCT track_id, artist_id FROM acc_cat),
track_albums AS (SELECT DISTINCT track_id, album_id FROM acc_cat),
locations AS (SELECT location_id, country FROM loc),
users AS (
    SELECT user_id, username, gender, birthdate, location AS location_id FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY load_batch) AS rn FROM acc_users)
    WHERE rn = 1
),
listening_sessions AS (
    SELECT CAST(session_id AS VARCHAR) AS session_id, user_id, track_id, listen_duration,
           start_session_time, device, location_id FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY load_batch) AS rn
        FROM acc_sessions)
    WHERE rn = 1
)
