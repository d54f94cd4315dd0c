-- Flight lines delivered more than once, with their number of copies.
SELECT file_name, line_offset, any_value(value) AS value, count(*)::BIGINT AS copies
FROM flight_lines
GROUP BY 1, 2
HAVING count(*) > 1
