-- Visits over the page-view events that arrived within ten days, each time of a
-- user counted once with the page of its latest event that names one.
WITH views AS (
    SELECT user_id, ts_ms, arg_max(page, seq) FILTER (page IS NOT NULL) AS page
    FROM view_events
    WHERE user_id IS NOT NULL AND ts_ms BETWEEN -62135596800000 AND 253402300799999 AND received_ms - ts_ms <= 864000000
    GROUP BY user_id, ts_ms
), gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS gap FROM views
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts_ms) AS visit FROM gaps
)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*)::BIGINT AS view_count,
       first(page ORDER BY ts_ms) AS entry_page, last(page ORDER BY ts_ms) AS exit_page
FROM numbered
GROUP BY user_id, visit
