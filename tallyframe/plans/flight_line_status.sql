-- Every distinct line classified as header, valid or rejected (strict rule),
-- with the tolerant parse flag for non-header lines.
WITH distinct_lines AS (
    SELECT file_name, line_offset, any_value(value) AS value
    FROM flight_lines
    GROUP BY 1, 2
),
checked AS (
    SELECT *, starts_with(value, 'Year') AS header, f,
           CASE WHEN starts_with(f[15], 'NA') THEN 0
                WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER)
           END AS arr,
           CASE WHEN starts_with(f[16], 'NA') THEN 0
                WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER)
           END AS dep
    FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM distinct_lines)
)
SELECT file_name, line_offset, value,
       CASE WHEN header THEN 'header' WHEN len(f) >= 16 AND dep IS NOT NULL THEN 'valid' ELSE 'rejected' END AS status,
       CASE WHEN NOT header THEN len(f) >= 19 AND arr IS NOT NULL AND dep IS NOT NULL END AS parse_ok
FROM checked
