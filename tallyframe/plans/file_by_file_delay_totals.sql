-- One replacing upsert of departure totals per source file, in file-name order,
-- over the stored totals table: the last file holding a flight wins.
WITH lines AS (
    SELECT file_name, string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
delays AS (
    SELECT file_name, f[10] AS flight_number,
           CASE WHEN starts_with(f[16], 'NA') THEN 0
                WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER)
           END AS d
    FROM lines
    WHERE len(f) >= 16
),
per_file AS (
    SELECT file_name, flight_number, sum(d)::BIGINT AS total
    FROM delays
    WHERE d IS NOT NULL
    GROUP BY 1, 2
),
last_run AS (
    SELECT flight_number, arg_max(total, file_name) AS total
    FROM per_file
    GROUP BY 1
)
SELECT coalesce(a.flight_number, r.flight_number) AS flight_number,
       coalesce(r.total, a.total_dep_delay) AS total_dep_delay,
       a.note
FROM air_totals a FULL OUTER JOIN last_run r ON a.flight_number = r.flight_number
