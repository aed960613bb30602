-- uses: feeds
SELECT release_date_y,
       CASE WHEN regexp_full_match(release_date_y, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND substr(release_date_y, 1, 4) <> '0000'
            THEN CAST(try_strptime(release_date_y, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(release_date_y, '[0-9]{4}') AND release_date_y <> '0000'
            THEN make_date(CAST(release_date_y AS INTEGER), 1, 1) END AS release_date,
       CASE WHEN release_date_y IS NULL THEN 'none'
            WHEN regexp_full_match(release_date_y, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND substr(release_date_y, 1, 4) = '0000' THEN 'none'
            WHEN regexp_full_match(release_date_y, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(release_date_y, '%Y-%m-%d') IS NOT NULL THEN 'full'
            WHEN regexp_full_match(release_date_y, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'error'
            WHEN regexp_full_match(release_date_y, '[0-9]{4}') AND release_date_y <> '0000'
            THEN 'year'
            ELSE 'none' END AS kind
FROM (SELECT DISTINCT release_date_y FROM track_catalog)
