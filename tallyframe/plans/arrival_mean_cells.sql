-- Late-flight arrival means as keyed-store cells: UTF-8 key, family avg,
-- empty qualifier, the mean as a 4-byte big-endian integer.
WITH lines AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
means AS (
    SELECT f[10] AS flight_number,
           (sum(coalesce(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END, 0))
             // count(*))::BIGINT AS m
    FROM lines
    WHERE len(f) >= 10
    GROUP BY 1
    HAVING sum(coalesce(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END, 0)) > 0
)
SELECT encode(flight_number) AS row_key, 'avg' AS family, '' AS qualifier,
       unhex(right(lpad(hex(m), 16, '0'), 8)) AS value
FROM means
