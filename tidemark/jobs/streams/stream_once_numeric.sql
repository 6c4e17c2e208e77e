-- Each copy holds the rows up to one range above the smallest offset.
SELECT 'seq_byte' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_byte <= (SELECT min(seq_byte)::HUGEINT + 1 FROM source_rows)
UNION ALL
SELECT 'seq_short' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_short <= (SELECT min(seq_short)::HUGEINT + 100 FROM source_rows)
UNION ALL
SELECT 'seq_int' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE seq_int <= (SELECT min(seq_int)::HUGEINT + 5000 FROM source_rows)
UNION ALL
SELECT 'row_id' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE row_id <= (SELECT min(row_id)::HUGEINT + 1000000000 FROM source_rows)
UNION ALL
SELECT 'score_float' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE isfinite(score_float) AND score_float <= (
    SELECT (min(score_float)::VARCHAR::DOUBLE + 1)::FLOAT
    FROM source_rows
    WHERE isfinite(score_float)
)
UNION ALL
SELECT 'score_double' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE isfinite(score_double) AND score_double <= (
    SELECT min(score_double) + 1 FROM source_rows WHERE isfinite(score_double)
)
UNION ALL
SELECT 'score_decimal' AS offset_column, count(*) AS n, sum(row_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE score_decimal <= (SELECT min(score_decimal) + 1 FROM source_rows)
