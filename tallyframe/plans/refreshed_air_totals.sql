-- Stored per-flight totals with this batch's departure totals upserted.
WITH lines AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
delays AS (
    SELECT f[10] AS flight_number,
           CASE WHEN starts_with(f[16], 'NA') THEN 0
                WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER)
           END AS d
    FROM lines
    WHERE len(f) >= 16
),
batch AS (
    SELECT flight_number, sum(d)::BIGINT AS total
    FROM delays
    WHERE d IS NOT NULL
    GROUP BY 1
)
SELECT coalesce(a.flight_number, b.flight_number) AS flight_number,
       coalesce(b.total, a.total_dep_delay) AS total_dep_delay,
       a.note
FROM air_totals a FULL OUTER JOIN batch b ON a.flight_number = b.flight_number
