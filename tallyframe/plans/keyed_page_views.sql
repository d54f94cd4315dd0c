-- Events keyed by MD5(user id) followed by the 8-byte big-endian event time.
SELECT seq, user_id, page, ts_ms,
       unhex(md5(user_id)) || unhex(lpad(hex(ts_ms), 16, '0')) AS row_key
FROM view_events
