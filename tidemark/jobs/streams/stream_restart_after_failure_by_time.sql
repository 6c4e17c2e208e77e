-- The second run writes batch 2 again, and goes on from there.
WITH RECURSIVE bounds AS (
    SELECT min(row_time) AS oldest, max(row_time) AS newest, INTERVAL 168 HOUR AS step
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
SELECT row_id, row_time, batch_no, if(batch_no < 2, 1, 2) AS run_no
FROM source_rows ASOF JOIN batches ON row_time <= hi
