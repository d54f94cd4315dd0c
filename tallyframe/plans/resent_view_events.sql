-- Row keys carried by more than one keyable event, with re-send statistics.
SELECT unhex(md5(user_id)) || unhex(lpad(hex(ts_ms), 16, '0')) AS row_key,
       any_value(user_id) AS user_id,
       any_value(ts_ms) AS ts_ms,
       count(*)::BIGINT AS events,
       count(DISTINCT page)::BIGINT AS pages,
       min(seq) AS first_seq,
       max(seq) AS last_seq,
       max(received_ms) - min(received_ms) AS resend_lag_ms
FROM view_events
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
