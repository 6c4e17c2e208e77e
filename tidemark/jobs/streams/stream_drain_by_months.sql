-- Each row belongs to the first batch whose end reaches it.
WITH RECURSIVE bounds AS (
    SELECT min(posting_date) AS oldest, max(posting_date) AS newest, INTERVAL 3 MONTH AS step
    FROM daily_postings
),
batches AS (
    SELECT 0::BIGINT AS batch_no, oldest AS lo, least(oldest + step, newest)::DATE AS hi
    FROM bounds
    WHERE oldest <= newest
    UNION ALL
    SELECT batch_no + 1, hi, least(hi + step, newest)::DATE
    FROM batches, bounds
    WHERE hi < newest
)
SELECT account_id, posting_date, book, amount, batch_no
FROM daily_postings ASOF JOIN batches ON posting_date <= hi
