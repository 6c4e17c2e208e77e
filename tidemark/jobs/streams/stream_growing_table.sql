-- A run delivers the rows it sees above all that earlier runs saw.
WITH runs (run_no, moment) AS (
    VALUES
        (1, TIMESTAMPTZ '2025-02-28 12:00:00+00'),
        (2, TIMESTAMPTZ '2025-03-10 12:00:00+00'),
        (3, TIMESTAMPTZ '2025-03-18 12:00:00+00'),
        (4, TIMESTAMPTZ '2025-03-28 12:00:00+00'),
        (5, TIMESTAMPTZ 'infinity')
),
ends AS (
    SELECT run_no, moment, max(row_id) AS newest,
           lag(max(row_id)) OVER (ORDER BY run_no) AS previous
    FROM runs LEFT JOIN source_rows ON visible_at <= moment
    GROUP BY run_no, moment
)
SELECT row_id, account_id, amount, run_no
FROM ends JOIN source_rows ON visible_at <= moment
WHERE previous IS NULL OR row_id > previous
