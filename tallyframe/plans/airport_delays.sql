-- Departures, arrivals and their mean delays per airport, over clean records.
WITH lines AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM flight_lines
    WHERE NOT starts_with(value, 'Year')
),
records AS (
    SELECT f[17] AS origin, f[18] AS dest,
           CASE WHEN starts_with(f[15], 'NA') THEN 0
                WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER)
           END AS arr,
           CASE WHEN starts_with(f[16], 'NA') THEN 0
                WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER)
           END AS dep
    FROM lines
    WHERE len(f) >= 19
),
clean AS (SELECT * FROM records WHERE arr IS NOT NULL AND dep IS NOT NULL)
SELECT airport, count(dep) AS departures, avg(dep) AS avg_dep_delay, count(arr) AS arrivals, avg(arr) AS avg_arr_delay
FROM (SELECT origin AS airport, dep, NULL AS arr FROM clean UNION ALL SELECT dest, NULL, arr FROM clean)
GROUP BY airport
