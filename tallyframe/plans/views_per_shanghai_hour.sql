-- Stored views per Asia/Shanghai local hour of the time inside the row key;
-- undecodable keys count at time -1.
WITH k AS (
    SELECT CASE WHEN octet_length(row_key) >= 24 THEN
               (('0x' || substr(hex(row_key), 33, 16))::UBIGINT::HUGEINT
                - CASE WHEN substr(hex(row_key), 33, 1) >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT
           END AS t
    FROM page_view_rows
),
v AS (
    SELECT CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN t ELSE -1 END AS t FROM k
)
SELECT hour(timezone('Asia/Shanghai', timezone('UTC', make_timestamp(t * 1000))))::BIGINT AS hour_of_day,
       count(*)::BIGINT AS view_count
FROM v
GROUP BY 1
