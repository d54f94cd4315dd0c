-- Stored views per UTC hour, leaving out rows whose key cannot be decoded.
WITH k AS (
    SELECT CASE WHEN octet_length(row_key) >= 24 THEN
               (('0x' || substr(hex(row_key), 33, 16))::UBIGINT::HUGEINT
                - CASE WHEN substr(hex(row_key), 33, 1) >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT
           END AS t
    FROM page_view_rows
)
SELECT (((t % 86400000) + 86400000) % 86400000 // 3600000)::BIGINT AS hour_of_day, count(*)::BIGINT AS view_count
FROM k
WHERE t BETWEEN -62135596800000 AND 253402300799999
GROUP BY 1
