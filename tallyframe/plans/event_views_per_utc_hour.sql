-- Distinct keyed events per UTC hour of their time (-1, hour 23, when invalid).
WITH keyed AS (
    SELECT DISTINCT unhex(md5(user_id)) || unhex(lpad(hex(ts_ms), 16, '0')) AS row_key,
           CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN ts_ms ELSE -1 END AS t
    FROM view_events
    WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT (((t % 86400000) + 86400000) % 86400000 // 3600000)::BIGINT AS hour_of_day, count(*)::BIGINT AS view_count
FROM keyed
GROUP BY 1
