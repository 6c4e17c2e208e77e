-- Each window ends one step after the one before, and the last at the newest offset.
WITH RECURSIVE bounds AS (
    SELECT DATE '2023-06-01' AS oldest, max(posting_date) AS newest, 7 AS step
    FROM daily_postings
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
SELECT window_no, lo, hi, count(posting_date) AS n
FROM batches
LEFT JOIN daily_postings ON posting_date BETWEEN lo AND hi AND (posting_date > lo OR window_no = 0)
GROUP BY window_no, lo, hi
