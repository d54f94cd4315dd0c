-- Distinct lines whose record year-month differs from their file's year/month folders.
WITH lines AS (
    SELECT file_name, line_offset, string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
judged AS (
    SELECT file_name, line_offset,
           CASE WHEN regexp_extract(file_name, '(^|/)([0-9]{4})/([0-9]{2})/', 2) <> ''
                THEN regexp_extract(file_name, '(^|/)([0-9]{4})/([0-9]{2})/', 2) || '-'
                     || regexp_extract(file_name, '(^|/)([0-9]{4})/([0-9]{2})/', 3) END AS file_month,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
                     AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
                THEN printf('%04d-%02d', TRY_CAST(f[1] AS INTEGER), TRY_CAST(f[2] AS INTEGER)) END AS record_month
    FROM lines
)
SELECT DISTINCT file_name, line_offset, file_month, record_month
FROM judged
WHERE file_month <> record_month
