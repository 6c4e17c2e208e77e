-- Each row belongs to the first batch whose end reaches it.
WITH RECURSIVE bounds AS (
    SELECT min(ts) AS oldest, max(ts) AS newest, INTERVAL 168 HOUR AS step
    FROM events
),
batches AS (
    SELECT 0::BIGINT AS batch_no, oldest AS lo, least(oldest + step, newest) AS hi
    FROM bounds
    WHERE oldest <= newest
    UNION ALL
    SELECT batch_no + 1, hi, least(hi + step, newest)
    FROM batches, bounds
    WHERE hi < newest
)
SELECT event_id, ts, event_type, batch_no
FROM events ASOF JOIN batches ON ts <= hi
