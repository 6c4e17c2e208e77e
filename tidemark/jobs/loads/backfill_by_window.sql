-- Each row belongs to the first window whose end reaches it, if it has a time.
WITH RECURSIVE bounds AS (
    SELECT min(row_time) AS oldest, max(row_time) AS newest, INTERVAL 24 HOUR AS step
    FROM source_rows
),
batches AS (
    SELECT 0::BIGINT AS window_no, oldest AS lo, least(oldest + step, newest) AS hi
    FROM bounds
    WHERE oldest <= newest
    UNION ALL
    SELECT window_no + 1, hi, least(hi + step, newest)
    FROM batches, bounds
    WHERE hi < newest
)
SELECT row_id, row_time, amount, window_no
FROM source_rows ASOF LEFT JOIN batches ON row_time <= hi
