-- Every run of two to five words of a line that is also a whole line somewhere,
-- counted per file and ranked.
WITH lines AS (
    SELECT file_name,
           list_transform(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]'), lambda x: x <> ''), lambda x: replace(x, '“', '')) AS words
    FROM text_lines
), files AS (
    SELECT file_name, sum(len(words)) AS length FROM lines GROUP BY file_name
), searched AS (
    SELECT DISTINCT array_to_string(words, ' ') AS phrase FROM lines WHERE len(words) BETWEEN 2 AND 5
), starts AS (
    SELECT file_name, words, unnest(range(1, len(words))) AS s FROM lines
), runs AS (
    SELECT file_name, array_to_string(words[s:s + k - 1], ' ') AS phrase
    FROM starts, (SELECT unnest([2, 3, 4, 5]) AS k) WHERE s + k - 1 <= len(words)
), hits AS (
    SELECT phrase, file_name, count(*) AS f FROM runs SEMI JOIN searched USING (phrase) GROUP BY ALL
), scored AS (
    SELECT phrase, file_name, f,
           ln(1 + ((SELECT count(*) FROM files) - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE)) * (2.2::DOUBLE * f)
           / (f + 0.3::DOUBLE + 0.9::DOUBLE * length / (SELECT avg(length) FROM files)) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY phrase) AS n FROM hits) JOIN files USING (file_name)
)
SELECT phrase, file_name, f AS occurrences, score,
       row_number() OVER (PARTITION BY phrase ORDER BY score DESC, file_name) AS rank
FROM scored
