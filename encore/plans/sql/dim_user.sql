-- uses: warehouse
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS surrogate_id, user_id, username,
       gender, birthdate, location_id, TIMESTAMP '2024-07-01 00:00:00' AS valid_from,
       TIMESTAMP '2030-01-01 00:00:00' AS valid_to, true AS is_current
FROM users
