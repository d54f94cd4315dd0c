-- Rows that differ between two versions of the keyed table: the stored rows with
-- the writes of even batches on top, and with those of odd batches.
WITH writes AS (
    SELECT v.version, row_key, user_id, page, -1 AS seq FROM page_view_rows, (SELECT unnest([0, 1]) AS version) v
    UNION ALL
    SELECT ((batch_id % 2) + 2) % 2, row_key, user_id, page, seq FROM view_changes
), versions AS (
    SELECT version, row_key,
           arg_max(user_id, seq) FILTER (user_id IS NOT NULL) AS user_id,
           arg_max(page, seq) FILTER (page IS NOT NULL) AS page
    FROM writes
    GROUP BY ALL
)
SELECT coalesce(o.row_key, n.row_key) AS row_key,
       CASE WHEN o.row_key IS NULL THEN 'added' WHEN n.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.user_id AS old_user_id, o.page AS old_page, n.user_id AS new_user_id, n.page AS new_page
FROM (FROM versions WHERE version = 0) o FULL JOIN (FROM versions WHERE version = 1) n ON o.row_key = n.row_key
WHERE o.row_key IS NULL OR n.row_key IS NULL
   OR o.user_id IS DISTINCT FROM n.user_id OR o.page IS DISTINCT FROM n.page
