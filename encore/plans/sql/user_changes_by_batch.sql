, versions AS (
    SELECT user_id, CAST(make_date(2024, 1, 1) + to_months(load_batch) AS TIMESTAMP) AS valid_from,
           load_batch,
           row_number() OVER (PARTITION BY user_id ORDER BY load_batch) AS rn,
           lag(struct_pack(username, gender, birthdate, location))
               OVER (PARTITION BY user_id ORDER BY load_batch) AS prev,
           struct_pack(username, gender, birthdate, location) AS cur
    FROM acc_users
),
opened AS (SELECT * FROM versions WHERE rn = 1 OR prev IS DISTINCT FROM cur),
first_seen AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY load_batch) AS k
               FROM opened),
batches AS (SELECT DISTINCT load_batch FROM listener_feed)
SELECT b.load_batch,
       count(f.user_id) FILTER (WHERE f.k = 1) AS new_users,
       count(f.user_id) FILTER (WHERE f.k > 1) AS changed_users,
       (SELECT count(DISTINCT user_id) FROM opened o WHERE o.load_batch <= b.load_batch)
           AS current_users
FROM batches b LEFT JOIN first_seen f ON f.load_batch = b.load_batch
GROUP BY b.load_batch
