-- Net departure delay per flight number over lines passing the strict rule.
WITH lines AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
delays AS (
    SELECT f[10] AS flight_number,
           CASE WHEN starts_with(f[16], 'NA') THEN 0
                WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER)
           END AS dep_delay
    FROM lines
    WHERE len(f) >= 16
)
SELECT flight_number, sum(dep_delay)::BIGINT AS total_dep_delay
FROM delays
WHERE dep_delay IS NOT NULL
GROUP BY 1
