-- Each window ends one step after the one before, and the last at the newest offset.
WITH RECURSIVE bounds AS (
    SELECT min(score_decimal) AS oldest, max(score_decimal) AS newest, 0.25 AS step
    FROM source_rows
),
batches AS (
    SELECT 0::BIGINT AS window_no, oldest AS lo, least(oldest + step, newest)::DECIMAL(22, 21) AS hi
    FROM bounds
    WHERE oldest <= newest
    UNION ALL
    SELECT window_no + 1, hi, least(hi + step, newest)::DECIMAL(22, 21)
    FROM batches, bounds
    WHERE hi < newest
)
SELECT window_no, lo, hi, count(score_decimal) AS n
FROM batches
LEFT JOIN source_rows ON score_decimal BETWEEN lo AND hi AND (score_decimal > lo OR window_no = 0)
GROUP BY window_no, lo, hi
