-- The second run takes over at batch 3.
WITH RECURSIVE bounds AS (
    SELECT min(row_id) AS oldest, max(row_id) AS newest,
           greatest((max(row_id) - min(row_id) + 7) // 8, 1) AS step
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
SELECT row_id, account_id, amount, batch_no, if(batch_no < 3, 1, 2) AS run_no
FROM source_rows ASOF JOIN batches ON row_id <= hi
