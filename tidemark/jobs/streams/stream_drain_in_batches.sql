-- Every batch with the totals of its rows, if it has any.
WITH RECURSIVE bounds AS (
    SELECT min(row_time) AS oldest, max(row_time) AS newest, INTERVAL 48 HOUR AS step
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
SELECT batch_no, hi AS end_time, count(row_id) AS n, sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM batches LEFT JOIN source_rows ON row_time BETWEEN lo AND hi AND (row_time > lo OR batch_no = 0)
GROUP BY batch_no, hi
