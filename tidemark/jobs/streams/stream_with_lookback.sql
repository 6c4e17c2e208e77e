-- A row is added by the first run that sees it within its look-back.
WITH runs (run_no, moment) AS (
    VALUES
        (1, TIMESTAMPTZ '2025-03-10 12:00:00+00'),
        (2, TIMESTAMPTZ '2025-03-18 12:00:00+00'),
        (3, TIMESTAMPTZ '2025-03-28 12:00:00+00'),
        (4, TIMESTAMPTZ 'infinity')
),
ends AS (
    SELECT run_no, moment, max(row_time) AS newest,
           lag(max(row_time)) OVER (ORDER BY run_no) AS previous
    FROM runs LEFT JOIN source_rows ON visible_at <= moment
    GROUP BY run_no, moment
)
SELECT row_id, row_time, run_no, coalesce(row_time <= previous, false) AS recovered
FROM ends JOIN source_rows ON visible_at <= moment
WHERE row_time IS NOT NULL AND (previous IS NULL OR row_time > previous - INTERVAL 48 HOUR)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY run_no) = 1
