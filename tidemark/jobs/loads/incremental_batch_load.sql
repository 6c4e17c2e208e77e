-- A run loads the rows it sees dated after all that earlier runs saw.
WITH runs (run_no, moment) AS (
    VALUES
        (1, TIMESTAMPTZ '2024-01-31 12:00:00+00'),
        (2, TIMESTAMPTZ '2024-12-31 12:00:00+00'),
        (3, TIMESTAMPTZ 'infinity')
),
ends AS (
    SELECT run_no, moment, max(posting_date) AS newest,
           lag(max(posting_date)) OVER (ORDER BY run_no) AS previous
    FROM runs LEFT JOIN daily_postings ON visible_at <= moment
    GROUP BY run_no, moment
)
SELECT account_id, posting_date, book, amount, run_no
FROM ends JOIN daily_postings ON visible_at <= moment
WHERE posting_date IS NOT NULL AND (previous IS NULL OR posting_date > previous)
