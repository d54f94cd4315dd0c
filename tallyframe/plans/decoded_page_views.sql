-- Event time recovered from bytes 17-24 of each stored row key; -1 and
-- key_ok = false for short keys and instants outside years 1-9999.
WITH k AS (
    SELECT row_key, user_id, page,
           CASE WHEN octet_length(row_key) >= 24 THEN
               (('0x' || substr(hex(row_key), 33, 16))::UBIGINT::HUGEINT
                - CASE WHEN substr(hex(row_key), 33, 1) >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT
           END AS t
    FROM page_view_rows
)
SELECT row_key, user_id, page,
       CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN t ELSE -1 END AS ts_ms,
       coalesce(t BETWEEN -62135596800000 AND 253402300799999, false) AS key_ok
FROM k
