-- Each stream's last committed end is compared with every value of its column.
WITH entries AS (
    SELECT DISTINCT stream_id, batch_no, offset_column, committed_at,
           CASE
               WHEN offset_column IN ('seq_byte', 'seq_short', 'seq_int', 'row_id')
                   AND NOT end_offset SIMILAR TO '[+-]?\d+' THEN NULL
               WHEN offset_column = 'seq_byte' THEN try_cast(end_offset AS TINYINT)
               WHEN offset_column = 'seq_short' THEN try_cast(end_offset AS SMALLINT)
               WHEN offset_column = 'seq_int' THEN try_cast(end_offset AS INT)
               WHEN offset_column = 'row_id' THEN try_cast(end_offset AS BIGINT)
               WHEN offset_column = 'score_decimal' AND end_offset SIMILAR TO '[+-]?\d*(\.\d{0,21}0*)?'
                   THEN replace(try_cast(end_offset AS DECIMAL(22, 21))::VARCHAR, '.', '')::HUGEINT
               WHEN offset_column = 'row_date' AND end_offset SIMILAR TO '\d{4}-\d\d-\d\d'
                   THEN epoch_us(try_cast(end_offset AS DATE))
               WHEN offset_column = 'row_time'
                   AND end_offset SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                   THEN epoch_us(try_cast(end_offset AS TIMESTAMP))
           END AS exact,
           CASE
               WHEN NOT end_offset SIMILAR TO '[-+.eE\d]+' THEN NULL
               WHEN offset_column = 'score_float' THEN try_cast(end_offset AS FLOAT)::DOUBLE
               WHEN offset_column = 'score_double' THEN try_cast(end_offset AS DOUBLE)
           END AS floating,
           if(
               exact IS NOT NULL OR isfinite(floating),
               {'exact': coalesce(exact, 0), 'floating': coalesce(floating, 0)},
               NULL
           ) AS place
    FROM offset_log
),
offsets (offset_column, amount, exact, floating) AS (
    SELECT 'row_id', amount, row_id, 0 FROM source_rows
    UNION ALL
    SELECT 'seq_byte', amount, seq_byte, 0 FROM source_rows
    UNION ALL
    SELECT 'seq_short', amount, seq_short, 0 FROM source_rows
    UNION ALL
    SELECT 'seq_int', amount, seq_int, 0 FROM source_rows
    UNION ALL
    SELECT 'score_float', amount, 0, score_float::DOUBLE FROM source_rows
    UNION ALL
    SELECT 'score_double', amount, 0, score_double FROM source_rows
    UNION ALL
    SELECT 'score_decimal', amount, replace(score_decimal::VARCHAR, '.', '')::HUGEINT, 0
    FROM source_rows
    UNION ALL
    SELECT 'row_time', amount, epoch_us(row_time), 0 FROM source_rows
    UNION ALL
    SELECT 'row_date', amount, epoch_us(row_date), 0 FROM source_rows
),
usable AS (
    SELECT offset_column, {'exact': exact, 'floating': floating} AS source_place
    FROM offsets
    WHERE exact IS NOT NULL AND isfinite(floating)
),
positions AS (
    SELECT stream_id, batch_no, offset_column, place
    FROM entries
    WHERE committed_at IS NOT NULL
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY stream_id)
)
SELECT stream_id, batch_no,
       CASE
           WHEN place IS NULL THEN 'invalid'
           WHEN bool_or(source_place > place) THEN 'lagging'
           WHEN bool_or(source_place = place) THEN 'caught_up'
           ELSE 'source_behind'
       END AS status,
       if(place IS NULL, NULL, count(*) FILTER (source_place > place)) AS n_pending
FROM positions LEFT JOIN usable USING (offset_column)
GROUP BY stream_id, batch_no, place
