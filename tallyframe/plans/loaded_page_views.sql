-- Keyed page-view table built from events alone: one row per key, each cell
-- the non-NULL value of the event with the largest seq.
WITH events AS (
    SELECT unhex(md5(user_id)) || unhex(lpad(hex(ts_ms), 16, '0')) AS row_key, user_id, page, seq
    FROM view_events
    WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT row_key,
       arg_max(user_id, seq) FILTER (WHERE user_id IS NOT NULL) AS user_id,
       arg_max(page, seq) FILTER (WHERE page IS NOT NULL) AS page
FROM events
GROUP BY 1
