-- Each value is compared with both ends in its own type.
WITH compared (offset_column, is_usable, is_above_a, is_at_a, is_up_to_b) AS (
    SELECT 'seq_byte', seq_byte IS NOT NULL, seq_byte > a, seq_byte = a,
           seq_byte <= b
    FROM source_rows, (SELECT 99 AS a, 110 AS b)
    UNION ALL
    SELECT 'seq_short', seq_short IS NOT NULL, seq_short > a, seq_short = a,
           seq_short <= b
    FROM source_rows, (SELECT 999 AS a, 1200 AS b)
    UNION ALL
    SELECT 'seq_int', seq_int IS NOT NULL, seq_int > a, seq_int = a,
           seq_int <= b
    FROM source_rows, (SELECT 9000 AS a, 20000 AS b)
    UNION ALL
    SELECT 'row_id', row_id IS NOT NULL, row_id > a, row_id = a,
           row_id <= b
    FROM source_rows, (SELECT 99000000000 AS a, 101000000000 AS b)
    UNION ALL
    SELECT 'score_float', isfinite(score_float), score_float > a, score_float = a,
           score_float <= b
    FROM source_rows, (SELECT '3.1'::FLOAT AS a, '5.5'::FLOAT AS b)
    UNION ALL
    SELECT 'score_double', isfinite(score_double), score_double > a, score_double = a,
           score_double <= b
    FROM source_rows, (SELECT '3.1'::DOUBLE AS a, '5.5'::DOUBLE AS b)
    UNION ALL
    SELECT 'score_decimal', score_decimal IS NOT NULL, score_decimal > a, score_decimal = a,
           score_decimal <= b
    FROM source_rows, (SELECT 3.1 AS a, 5.5 AS b)
    UNION ALL
    SELECT 'row_date', row_date IS NOT NULL, row_date > a, row_date = a,
           row_date <= b
    FROM source_rows, (SELECT DATE '2025-03-08' AS a, DATE '2025-03-15' AS b)
    UNION ALL
    SELECT 'row_time', row_time IS NOT NULL, row_time > a, row_time = a,
           row_time <= b
    FROM source_rows, (SELECT TIMESTAMPTZ '2025-03-08 00:00:00+00' AS a,
           TIMESTAMPTZ '2025-03-15 00:00:00+00' AS b)
)
SELECT offset_column,
       count(*) FILTER (is_above_a AND is_up_to_b) AS n_open_closed,
       count(*) FILTER ((is_above_a OR is_at_a) AND is_up_to_b) AS n_closed,
       count(*) FILTER (is_usable AND is_up_to_b) AS n_up_to,
       count(compared.offset_column) FILTER (is_usable IS NOT TRUE) AS n_unreadable
FROM compared
RIGHT JOIN unnest([
    'seq_byte', 'seq_short', 'seq_int', 'row_id', 'score_float', 'score_double', 'score_decimal',
    'row_time', 'row_date'
]) AS candidates (offset_column) USING (offset_column)
GROUP BY offset_column
