-- Distinct keyed events with a valid time per UTC calendar hour.
WITH keyed AS (
    SELECT DISTINCT unhex(md5(user_id)) || unhex(lpad(hex(ts_ms), 16, '0')) AS row_key, ts_ms
    FROM view_events
    WHERE user_id IS NOT NULL AND ts_ms BETWEEN -62135596800000 AND 253402300799999
)
SELECT make_timestamp((ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) * 1000) AS hour_start,
       count(*)::BIGINT AS view_count
FROM keyed
GROUP BY 1
