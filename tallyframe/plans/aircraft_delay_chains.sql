-- The legs of each aircraft's day with the delay taken over from the leg before.
-- A leg without such a delay starts a chain, which lasts until the next one.
WITH lines AS (
    SELECT DISTINCT file_name, line_offset, string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
), typed AS (
    SELECT f[11] AS tail_number, f[1] AS year, f[2] AS month, f[3] AS day, f[10] AS flight_number, file_name, line_offset,
           CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS scheduled,
           CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS arrived,
           CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS departed
    FROM lines
), legs AS (
    SELECT *, greatest(departed, 0) AS delay,
           row_number() OVER (PARTITION BY tail_number, year, month, day ORDER BY scheduled, file_name, line_offset) AS leg_no,
           greatest(coalesce(lag(arrived) OVER (PARTITION BY tail_number, year, month, day ORDER BY scheduled, file_name, line_offset), 0), 0) AS late_before
    FROM typed
    WHERE scheduled IS NOT NULL AND arrived IS NOT NULL AND departed IS NOT NULL
      AND tail_number NOT IN ('', '0', '000000', 'NA', 'UNKNOW')
)
SELECT tail_number, year, month, day, leg_no, flight_number, delay, least(delay, late_before) AS passed_on,
       max(CASE WHEN least(delay, late_before) = 0 THEN leg_no END)
           OVER (PARTITION BY tail_number, year, month, day ORDER BY leg_no) AS root_leg
FROM legs
