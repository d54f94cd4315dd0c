-- Truncated mean arrival delay of flight numbers whose summed delay is positive.
WITH lines AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
delays AS (
    SELECT f[10] AS flight_number,
           coalesce(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END, 0) AS arr_delay
    FROM lines
    WHERE len(f) >= 10
)
SELECT flight_number, (sum(arr_delay) // count(*))::BIGINT AS avg_arr_delay
FROM delays
GROUP BY 1
HAVING sum(arr_delay) > 0
