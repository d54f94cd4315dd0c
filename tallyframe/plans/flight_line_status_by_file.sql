-- Per source file: distinct lines, headers, lines valid and rejected under the
-- strict departure rule, and lines the tolerant parse marks clean.
WITH distinct_lines AS (
    SELECT file_name, line_offset, any_value(value) AS value
    FROM flight_lines
    GROUP BY 1, 2
),
checked AS (
    SELECT file_name, starts_with(value, 'Year') AS header, f,
           CASE WHEN starts_with(f[15], 'NA') THEN 0
                WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER)
           END AS arr,
           CASE WHEN starts_with(f[16], 'NA') THEN 0
                WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER)
           END AS dep
    FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM distinct_lines)
)
SELECT file_name,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE header)::BIGINT AS header_lines,
       count(*) FILTER (WHERE NOT header AND len(f) >= 16 AND dep IS NOT NULL)::BIGINT AS valid_lines,
       count(*) FILTER (WHERE NOT header AND NOT (len(f) >= 16 AND dep IS NOT NULL))::BIGINT AS rejected_lines,
       count(*) FILTER (WHERE NOT header AND len(f) >= 19 AND arr IS NOT NULL AND dep IS NOT NULL)::BIGINT AS clean_records
FROM checked
GROUP BY 1
