-- Stored page-view rows with keyable events merged in: per key and cell, the
-- non-NULL value of the latest event (largest seq) wins over the stored value.
WITH events AS (
    SELECT unhex(md5(user_id)) || unhex(lpad(hex(ts_ms), 16, '0')) AS row_key, user_id, page, seq
    FROM view_events
    WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
),
latest AS (
    SELECT row_key,
           arg_max(user_id, seq) FILTER (WHERE user_id IS NOT NULL) AS user_id,
           arg_max(page, seq) FILTER (WHERE page IS NOT NULL) AS page
    FROM events
    GROUP BY 1
)
SELECT coalesce(s.row_key, n.row_key) AS row_key,
       coalesce(n.user_id, s.user_id) AS user_id,
       coalesce(n.page, s.page) AS page
FROM page_view_rows s FULL OUTER JOIN latest n ON s.row_key = n.row_key
