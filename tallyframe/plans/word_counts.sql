-- Tokens of every line (repeated lines count again), split at space, tab,
-- LF, CR and form feed, with every U+201C removed after splitting.
WITH pieces AS (
    SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS token
    FROM text_lines
)
SELECT replace(token, '“', '') AS word, count(*)::BIGINT AS word_count
FROM pieces
WHERE token <> ''
GROUP BY 1
