-- Batch 0 ends at the newest time of mid-March and delivers nothing.
WITH RECURSIVE bounds AS (
    SELECT min(row_time) AS oldest, max(row_time) AS newest,
           max(row_time) FILTER (visible_at <= TIMESTAMPTZ '2025-03-18 12:00:00+00') AS start
    FROM source_rows
),
batches AS (
    SELECT 0::BIGINT AS batch_no, coalesce(start, least(oldest + INTERVAL 168 HOUR, newest)) AS hi
    FROM bounds
    UNION ALL
    SELECT batch_no + 1, least(hi + INTERVAL 168 HOUR, newest)
    FROM batches, bounds
    WHERE hi < newest
)
SELECT row_id, row_time, batch_no
FROM source_rows ASOF JOIN batches ON row_time <= hi
WHERE coalesce(row_time > (SELECT start FROM bounds), true)
