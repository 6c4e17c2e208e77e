-- Each row belongs to the first batch whose end reaches it.
WITH RECURSIVE bounds AS (
    SELECT TIMESTAMPTZ '2025-03-12 00:00:00+00' AS oldest, max(row_time) AS newest,
           INTERVAL 168 HOUR AS step
    FROM source_rows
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
SELECT row_id, row_time, amount, batch_no
FROM source_rows ASOF JOIN batches ON row_time <= hi
WHERE row_time >= (SELECT oldest FROM bounds)
