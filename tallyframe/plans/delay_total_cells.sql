-- Departure totals as keyed-store cells: UTF-8 key, info:delayTime, decimal text value.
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
totals AS (
    SELECT flight_number, sum(d)::BIGINT AS total
    FROM delays
    WHERE d IS NOT NULL
    GROUP BY 1
)
SELECT encode(flight_number) AS row_key, 'info' AS family, 'delayTime' AS qualifier,
       encode(total::VARCHAR) AS value
FROM totals
