-- A batch is made by the first run that sees a time above the previous end.
WITH RECURSIVE runs (run_no, moment) AS (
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
),
batches AS (
    (
        SELECT 0::BIGINT AS batch_no, run_no, TIMESTAMPTZ '-infinity' AS lo,
               least(min(row_time) + INTERVAL 168 HOUR, max(row_time)) AS hi
        FROM runs JOIN source_rows ON visible_at <= moment AND row_time IS NOT NULL
        GROUP BY run_no
        ORDER BY run_no
        LIMIT 1
    )
    UNION ALL
    SELECT batch_no + 1, ends.run_no, hi, least(hi + INTERVAL 168 HOUR, newest)
    FROM batches JOIN ends ON hi < newest AND (previous IS NULL OR hi >= previous)
)
SELECT batch_no, run_no, hi AS end_time, count(row_id) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum
FROM batches
JOIN runs USING (run_no)
LEFT JOIN source_rows ON row_time > lo AND row_time <= hi AND visible_at <= moment
GROUP BY batch_no, run_no, hi
