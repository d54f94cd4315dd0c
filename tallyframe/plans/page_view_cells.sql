-- info:userId and info:page cells of the stored page-view rows, UTF-8 values.
SELECT row_key, 'info' AS family, 'userId' AS qualifier, encode(user_id) AS value
FROM page_view_rows WHERE user_id IS NOT NULL
UNION ALL
SELECT row_key, 'info' AS family, 'page' AS qualifier, encode(page) AS value
FROM page_view_rows WHERE page IS NOT NULL
