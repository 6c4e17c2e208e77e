-- The extremes of the finite values.
SELECT min(row_id) AS row_id_min,
       max(row_id) AS row_id_max,
       min(seq_byte) AS seq_byte_min,
       max(seq_byte) AS seq_byte_max,
       min(seq_short) AS seq_short_min,
       max(seq_short) AS seq_short_max,
       min(seq_int) AS seq_int_min,
       max(seq_int) AS seq_int_max,
       min(score_float) FILTER (isfinite(score_float)) AS score_float_min,
       max(score_float) FILTER (isfinite(score_float)) AS score_float_max,
       min(score_double) FILTER (isfinite(score_double)) AS score_double_min,
       max(score_double) FILTER (isfinite(score_double)) AS score_double_max,
       min(score_decimal) AS score_decimal_min,
       max(score_decimal) AS score_decimal_max,
       min(row_time) AS row_time_min,
       max(row_time) AS row_time_max,
       min(row_date) AS row_date_min,
       max(row_date) AS row_date_max
FROM source_rows
