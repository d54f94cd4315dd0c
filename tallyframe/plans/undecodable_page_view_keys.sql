-- Stored rows whose key is too short or holds an instant outside years 1-9999.
WITH k AS (
    SELECT row_key, octet_length(row_key) AS key_length,
           CASE WHEN octet_length(row_key) >= 24 THEN
               (('0x' || substr(hex(row_key), 33, 16))::UBIGINT::HUGEINT
                - CASE WHEN substr(hex(row_key), 33, 1) >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT
           END AS t
    FROM page_view_rows
)
SELECT row_key, key_length::INTEGER AS key_length,
       CASE WHEN key_length < 24 THEN 'short_key' ELSE 'time_out_of_range' END AS reason
FROM k
WHERE key_length < 24 OR NOT (t BETWEEN -62135596800000 AND 253402300799999)
