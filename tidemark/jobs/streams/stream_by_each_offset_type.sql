-- Each copy holds the rows that have a usable offset.
SELECT 'row_id' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE row_id IS NOT NULL
UNION ALL
SELECT 'seq_byte' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_byte IS NOT NULL
UNION ALL
SELECT 'seq_short' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_short IS NOT NULL
UNION ALL
SELECT 'seq_int' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_int IS NOT NULL
UNION ALL
SELECT 'score_float' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE isfinite(score_float)
UNION ALL
SELECT 'score_double' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE isfinite(score_double)
UNION ALL
SELECT 'score_decimal' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE score_decimal IS NOT NULL
UNION ALL
SELECT 'row_time' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE row_time IS NOT NULL
UNION ALL
SELECT 'row_date' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE row_date IS NOT NULL
