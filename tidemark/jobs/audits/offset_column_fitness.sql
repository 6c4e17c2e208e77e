-- Values become ranks within their column, so that all types can share one table.
WITH ranked (offset_column, visible_at, place) AS (
    SELECT 'row_id', epoch_us(visible_at),
           if(row_id IS NOT NULL, dense_rank() OVER (ORDER BY row_id), NULL)
    FROM source_rows
    UNION ALL
    SELECT 'seq_byte', epoch_us(visible_at),
           if(seq_byte IS NOT NULL, dense_rank() OVER (ORDER BY seq_byte), NULL)
    FROM source_rows
    UNION ALL
    SELECT 'seq_short', epoch_us(visible_at),
           if(seq_short IS NOT NULL, dense_rank() OVER (ORDER BY seq_short), NULL)
    FROM source_rows
    UNION ALL
    SELECT 'seq_int', epoch_us(visible_at),
           if(seq_int IS NOT NULL, dense_rank() OVER (ORDER BY seq_int), NULL)
    FROM source_rows
    UNION ALL
    SELECT 'score_float', epoch_us(visible_at),
           if(isfinite(score_float), dense_rank() OVER (ORDER BY score_float), NULL)
    FROM source_rows
    UNION ALL
    SELECT 'score_double', epoch_us(visible_at),
           if(isfinite(score_double), dense_rank() OVER (ORDER BY score_double), NULL)
    FROM source_rows
    UNION ALL
    SELECT 'score_decimal', epoch_us(visible_at),
           if(score_decimal IS NOT NULL, dense_rank() OVER (ORDER BY score_decimal), NULL)
    FROM source_rows
    UNION ALL
    SELECT 'row_time', epoch_us(visible_at),
           if(row_time IS NOT NULL, dense_rank() OVER (ORDER BY row_time), NULL)
    FROM source_rows
    UNION ALL
    SELECT 'row_date', epoch_us(visible_at),
           if(row_date IS NOT NULL, dense_rank() OVER (ORDER BY row_date), NULL)
    FROM source_rows
),
marks AS (
    SELECT offset_column, visible_at,
           max(max(place)) OVER (
               PARTITION BY offset_column ORDER BY visible_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS mark
    FROM ranked
    GROUP BY offset_column, visible_at
),
marked AS (
    SELECT offset_column, place, mark,
           count(place) OVER (PARTITION BY offset_column, place) AS ties
    FROM ranked JOIN marks USING (offset_column, visible_at)
)
SELECT offset_column, count(marked.offset_column) - count(place) AS n_null,
       count(DISTINCT place) AS n_distinct, coalesce(max(ties), 0) AS largest_tie,
       count(*) FILTER (place < mark) AS n_behind, count(*) FILTER (place = mark) AS n_tied
FROM marked
RIGHT JOIN unnest([
    'seq_byte', 'seq_short', 'seq_int', 'row_id', 'score_float', 'score_double', 'score_decimal',
    'row_time', 'row_date'
]) AS candidates (offset_column) USING (offset_column)
GROUP BY offset_column
