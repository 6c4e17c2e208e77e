-- The batches of three streams. Offsets are counted in days, microseconds and last decimal places.
WITH RECURSIVE offsets AS (
    SELECT 'row_date' AS offset_column, (row_date - DATE '1970-01-01')::HUGEINT AS place,
           7::HUGEINT AS step
    FROM source_rows
    UNION ALL
    SELECT 'row_time', epoch_us(row_time), 78 * 3600000000 FROM source_rows
    UNION ALL
    SELECT 'score_decimal', replace(score_decimal::VARCHAR, '.', '')::HUGEINT,
           2500000000000000000000
    FROM source_rows
),
batches AS (
    SELECT offset_column, step, max(place) AS newest, 0::BIGINT AS batch_no,
           min(place) - 1 AS lo, least(min(place) + step, max(place)) AS hi
    FROM offsets
    WHERE place IS NOT NULL
    GROUP BY offset_column, step
    UNION ALL
    SELECT offset_column, step, newest, batch_no + 1, hi, least(hi + step, newest)
    FROM batches
    WHERE hi < newest
),
spelled AS (
    SELECT batches.offset_column, batch_no, count(place) AS n_input,
           CASE batches.offset_column
               WHEN 'row_date' THEN (DATE '1970-01-01' + hi::INTEGER)::VARCHAR
               WHEN 'row_time' THEN strftime(make_timestamp(hi::BIGINT), '%Y-%m-%d %H:%M:%S.%f')
               ELSE if(hi < 0, '-', '') || regexp_replace(lpad(abs(hi)::VARCHAR, 22, '0'), '^.', '\0.')
           END AS end_offset
    FROM batches
    LEFT JOIN offsets ON offsets.offset_column = batches.offset_column AND place > lo AND place <= hi
    GROUP BY batches.offset_column, batch_no, hi
)
SELECT offset_column, batch_no,
       lag(end_offset) OVER (PARTITION BY offset_column ORDER BY batch_no) AS start_offset,
       end_offset, n_input
FROM spelled
