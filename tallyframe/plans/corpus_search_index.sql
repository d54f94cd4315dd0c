-- Files of each word with frequency, first offset and weight. Words are split
-- as in the word count.
WITH pieces AS (
    SELECT file_name, line_offset, unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS token
    FROM text_lines
), postings AS (
    SELECT replace(token, '“', '') AS word, file_name, count(*)::BIGINT AS occurrences, min(line_offset) AS first_offset
    FROM pieces
    WHERE token <> ''
    GROUP BY ALL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS file_count FROM postings
)
SELECT *, occurrences * ln((SELECT count(DISTINCT file_name) FROM text_lines) / file_count) AS weight
FROM counted
