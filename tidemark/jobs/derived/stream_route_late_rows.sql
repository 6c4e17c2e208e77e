-- A row is late if it is over an hour behind the newest time of earlier batches.
WITH RECURSIVE bounds AS (
    SELECT min(row_id) AS oldest, max(row_id) AS newest,
           greatest((max(row_id) - min(row_id) + 7) // 8, 1) AS step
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
),
numbered AS (
    SELECT row_id, row_time, batch_no FROM source_rows ASOF JOIN batches ON row_id <= hi
),
thresholds AS (
    SELECT batches.batch_no, max(row_time) - INTERVAL 1 HOUR AS threshold
    FROM batches JOIN numbered ON numbered.batch_no < batches.batch_no
    GROUP BY batches.batch_no
)
SELECT row_id, batch_no,
       CASE
           WHEN row_time IS NULL THEN 'no_time'
           WHEN row_time < threshold THEN 'late'
           ELSE 'on_time'
       END AS route
FROM numbered LEFT JOIN thresholds USING (batch_no)
