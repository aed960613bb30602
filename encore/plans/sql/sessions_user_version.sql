, versions AS (
    SELECT user_id, location_id AS home_location_id, valid_from,
           coalesce(lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from),
                    TIMESTAMP '2030-01-01 00:00:00') AS valid_to
    FROM (
        SELECT user_id, location AS location_id,
               CAST(make_date(2024, 1, 1) + to_months(load_batch) AS TIMESTAMP) AS valid_from,
               lag(struct_pack(username, gender, birthdate, location))
                   OVER (PARTITION BY user_id ORDER BY load_batch) AS prev,
               row_number() OVER (PARTITION BY user_id ORDER BY load_batch) AS rn,
               struct_pack(username, gender, birthdate, location) AS cur
        FROM acc_users)
    WHERE rn = 1 OR prev IS DISTINCT FROM cur
),
first_arrival AS (
    SELECT * FROM (
        SELECT session_id, user_id, location_id, load_batch,
               row_number() OVER (PARTITION BY session_id ORDER BY load_batch) AS rn
        FROM acc_sessions)
    WHERE rn = 1
)
SELECT CAST(s.session_id AS VARCHAR) AS session_id, s.user_id,
       v.valid_from AS version_valid_from, v.home_location_id,
       coalesce(s.location_id IS NOT NULL AND v.home_location_id IS NOT NULL
                AND s.location_id <> v.home_location_id, false) AS away
FROM first_arrival s
JOIN versions v ON v.user_id = s.user_id
 AND v.valid_from <= CAST(make_date(2024, 1, 1) + to_months(s.load_batch) AS TIMESTAMP)
 AND CAST(make_date(2024, 1, 1) + to_months(s.load_batch) AS TIMESTAMP) < v.valid_to
