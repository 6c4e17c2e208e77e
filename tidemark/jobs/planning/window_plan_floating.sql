-- The sum runs in doubles, and each end is that sum rounded to the column's type.
WITH RECURSIVE offsets AS (
    SELECT 'score_double' AS offset_column, score_double AS place, score_double AS spelled
    FROM source_rows
    WHERE isfinite(score_double)
    UNION ALL
    SELECT 'score_float', score_float::DOUBLE, score_float::VARCHAR::DOUBLE
    FROM source_rows
    WHERE isfinite(score_float)
),
edges AS (
    SELECT offset_column, max(place) AS newest, min(spelled) AS total, -1::BIGINT AS window_no,
           NULL::DOUBLE AS lo, min(place) AS hi
    FROM offsets
    GROUP BY offset_column
    UNION ALL
    SELECT offset_column, newest, total + 1e-1 AS next_total, window_no + 1, hi,
           least(if(offset_column = 'score_float', next_total::FLOAT::DOUBLE, next_total), newest)
    FROM edges
    WHERE hi < newest OR window_no < 0
),
windows AS (SELECT * FROM edges WHERE window_no >= 0)
SELECT w.offset_column, window_no, lo, hi, count(place) AS n
FROM windows AS w
LEFT JOIN offsets AS o
    ON o.offset_column = w.offset_column AND place <= hi AND (place > lo OR window_no = 0)
GROUP BY ALL
