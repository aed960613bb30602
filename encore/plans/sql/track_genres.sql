-- uses: feeds
SELECT DISTINCT track_id, trim(item, ' ') AS genre FROM (
    SELECT track_id, unnest(string_split(genres, ',')) AS item FROM track_catalog
    WHERE genres IS NOT NULL AND trim(genres, ' ') <> '')
WHERE trim(item, ' ') <> ''
