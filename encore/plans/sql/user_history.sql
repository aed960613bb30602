SELECT CAST(row_number() OVER (ORDER BY valid_from, user_id) AS INTEGER) AS surrogate_id,
       user_id, username, gender, birthdate, location_id, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from),
                TIMESTAMP '2030-01-01 00:00:00') AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM (
    SELECT user_id, username, gender, birthdate, location AS location_id,
           CAST(make_date(2024, 1, 1) + to_months(load_batch) AS TIMESTAMP) AS valid_from,
           lag(struct_pack(username, gender, birthdate, location))
               OVER (PARTITION BY user_id ORDER BY load_batch) AS prev,
           row_number() OVER (PARTITION BY user_id ORDER BY load_batch) AS rn,
           struct_pack(username, gender, birthdate, location) AS cur
    FROM acc_users)
WHERE rn = 1 OR prev IS DISTINCT FROM cur
