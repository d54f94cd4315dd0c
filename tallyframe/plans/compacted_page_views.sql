SELECT
    row_key,
    coalesce(max_by(c.user_id, c.seq) FILTER (c.user_id IS NOT NULL), any_value(s.user_id)) AS user_id,
    coalesce(max_by(c.page, c.seq) FILTER (c.page IS NOT NULL), any_value(s.page)) AS page
FROM page_view_rows AS s
FULL JOIN view_changes AS c USING (row_key)
GROUP BY row_key
