-- Words making up at least 0.1% of all tokens, with their exact counts.
WITH pieces AS (
    SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS token
    FROM text_lines
),
counts AS (
    SELECT replace(token, '“', '') AS word, count(*) AS n
    FROM pieces
    WHERE token <> ''
    GROUP BY 1
)
SELECT word, n::DOUBLE AS approx_count
FROM counts
WHERE n * 1000 >= (SELECT sum(n) FROM counts)
