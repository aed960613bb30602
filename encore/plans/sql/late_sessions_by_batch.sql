-- uses: feeds
SELECT load_batch, event_month, count(*) AS n_rows,
       coalesce(event_month < load_batch, false) AS late
FROM (SELECT load_batch, CAST(month(start_session_time) AS INTEGER) AS event_month
      FROM session_feed)
GROUP BY load_batch, event_month
