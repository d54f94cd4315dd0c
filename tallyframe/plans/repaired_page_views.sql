-- Stored page views with missing user ids looked up by the hash in the row key.
WITH known AS (
    SELECT DISTINCT user_id, md5(user_id) AS digest
    FROM (SELECT user_id FROM page_view_rows UNION ALL SELECT user_id FROM view_events)
    WHERE user_id IS NOT NULL
)
SELECT r.row_key, coalesce(r.user_id, k.user_id) AS user_id, r.page, k.user_id IS NOT NULL AS restored
FROM page_view_rows r
LEFT JOIN known k
    ON r.user_id IS NULL AND octet_length(r.row_key) >= 24 AND lower(left(hex(r.row_key), 32)) = k.digest
