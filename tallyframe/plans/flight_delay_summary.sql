-- Departure totals and late-flight arrival means side by side per flight number.
WITH lines AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
dep AS (
    SELECT flight_number, sum(d)::BIGINT AS total_dep_delay
    FROM (
        SELECT f[10] AS flight_number,
               CASE WHEN starts_with(f[16], 'NA') THEN 0
                    WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER)
               END AS d
        FROM lines
        WHERE len(f) >= 16
    )
    WHERE d IS NOT NULL
    GROUP BY 1
),
arr AS (
    SELECT f[10] AS flight_number,
           (sum(coalesce(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END, 0))
             // count(*))::BIGINT AS avg_arr_delay
    FROM lines
    WHERE len(f) >= 10
    GROUP BY 1
    HAVING sum(coalesce(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END, 0)) > 0
)
SELECT coalesce(dep.flight_number, arr.flight_number) AS flight_number, dep.total_dep_delay, arr.avg_arr_delay
FROM dep FULL OUTER JOIN arr ON dep.flight_number = arr.flight_number
