-- The last batch that the first run logs is delivered by the second, which sees every row.
WITH RECURSIVE runs (run_no, moment) AS (
    VALUES
        (1, TIMESTAMPTZ '2025-03-18 12:00:00+00'),
        (2, TIMESTAMPTZ 'infinity')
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
),
deliveries AS (
    SELECT batch_no, lo, hi, if(hi = newest, 2, run_no) AS run_no
    FROM batches JOIN ends USING (run_no)
)
SELECT row_id, batch_no, run_no
FROM deliveries
JOIN runs USING (run_no)
JOIN source_rows ON row_time > lo AND row_time <= hi AND visible_at <= moment
