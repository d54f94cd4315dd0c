-- Typed flight records (subset of columns) for every non-header line.
WITH lines AS (
    SELECT file_name, line_offset, string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
checked AS (
    SELECT *,
           CASE WHEN starts_with(f[15], 'NA') THEN 0
                WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER)
           END AS arr,
           CASE WHEN starts_with(f[16], 'NA') THEN 0
                WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER)
           END AS dep
    FROM lines
)
SELECT file_name, line_offset, f[10] AS flight_number,
       coalesce(arr, 0)::INTEGER AS arr_delay,
       (CASE WHEN arr IS NOT NULL AND dep IS NOT NULL THEN dep ELSE 0 END)::INTEGER AS dep_delay,
       CASE WHEN arr IS NOT NULL AND dep IS NOT NULL AND NOT starts_with(f[19], 'NA') THEN f[19] END AS distance,
       (len(f) >= 19 AND arr IS NOT NULL AND dep IS NOT NULL) AS parse_ok
FROM checked
