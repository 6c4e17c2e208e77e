-- Steps are taken in 64 bits, so they cannot pass the limit of a narrow type.
WITH RECURSIVE offsets AS (
    SELECT 'seq_byte' AS offset_column, seq_byte::BIGINT AS place, 10 AS step FROM source_rows
    UNION ALL
    SELECT 'seq_short', seq_short, 48 FROM source_rows
    UNION ALL
    SELECT 'seq_int', seq_int, 1440 FROM source_rows
),
windows AS (
    SELECT offset_column, step, max(place) AS newest, 0::BIGINT AS window_no, min(place) AS lo,
           least(min(place) + step, max(place)) AS hi
    FROM offsets
    WHERE place IS NOT NULL
    GROUP BY offset_column, step
    UNION ALL
    SELECT offset_column, step, newest, window_no + 1, hi, least(hi + step, newest)
    FROM windows
    WHERE hi < newest
)
SELECT w.offset_column, window_no, lo, hi, count(place) AS n
FROM windows AS w
LEFT JOIN offsets AS o
    ON o.offset_column = w.offset_column AND place <= hi AND (place > lo OR window_no = 0)
GROUP BY ALL
