-- Visits: a user's views in time order, cut where more than 30 minutes pass.
WITH keys AS (
    SELECT row_key[:16] AS user_hash, page, hex(row_key)[33:48] AS digits
    FROM page_view_rows
    WHERE octet_length(row_key) >= 24
), timed AS (
    SELECT user_hash, page,
           (('0x' || digits)::UBIGINT::HUGEINT
            - CASE WHEN digits >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT AS t
    FROM keys
), views AS (
    SELECT *, lag(t) OVER (PARTITION BY user_hash ORDER BY t) AS previous
    FROM timed
    WHERE t BETWEEN -62135596800000 AND 253402300799999
), numbered AS (
    SELECT *, count(*) FILTER (previous IS NULL OR t - previous > 1800000)
              OVER (PARTITION BY user_hash ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit
    FROM views
)
SELECT user_hash, min(t) AS start_ms, max(t) AS end_ms, count(*)::BIGINT AS view_count,
       count(DISTINCT page)::BIGINT AS page_count
FROM numbered
GROUP BY user_hash, visit
