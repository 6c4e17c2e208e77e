-- Each window ends one step after the one before, and the last at the newest offset.
WITH RECURSIVE bounds AS (
    SELECT min(row_id) AS oldest, max(row_id) AS newest,
           greatest((max(row_id) - min(row_id) + 999) // 1000, 1) AS step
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
SELECT window_no, lo, hi, count(row_id) AS n
FROM batches
LEFT JOIN source_rows ON row_id BETWEEN lo AND hi AND (row_id > lo OR window_no = 0)
GROUP BY window_no, lo, hi
