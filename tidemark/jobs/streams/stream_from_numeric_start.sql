-- Each copy holds the rows at or above its start.
SELECT 'seq_byte' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_byte >= 110
UNION ALL
SELECT 'seq_short' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_short >= 999
UNION ALL
SELECT 'seq_int' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_int >= 9000
UNION ALL
SELECT 'row_id' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE row_id >= 99000000000
UNION ALL
SELECT 'score_float' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE score_float >= 3 AND isfinite(score_float)
UNION ALL
SELECT 'score_double' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE score_double >= 3 AND isfinite(score_double)
UNION ALL
SELECT 'score_decimal' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE score_decimal >= 3
