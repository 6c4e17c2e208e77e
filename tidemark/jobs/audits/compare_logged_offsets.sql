-- Each end is read as an exact integer or as a double, by its recorded type.
WITH entries AS (
    SELECT DISTINCT stream_id, batch_no, offset_type, committed_at,
           CASE
               WHEN offset_type IN ('tinyint', 'smallint', 'int', 'bigint')
                   AND NOT end_offset SIMILAR TO '[+-]?\d+' THEN NULL
               WHEN offset_type = 'tinyint' THEN try_cast(end_offset AS TINYINT)
               WHEN offset_type = 'smallint' THEN try_cast(end_offset AS SMALLINT)
               WHEN offset_type = 'int' THEN try_cast(end_offset AS INT)
               WHEN offset_type = 'bigint' THEN try_cast(end_offset AS BIGINT)
               WHEN offset_type = 'decimal(22,21)' AND end_offset SIMILAR TO '[+-]?\d*(\.\d{0,21}0*)?'
                   THEN replace(try_cast(end_offset AS DECIMAL(22, 21))::VARCHAR, '.', '')::HUGEINT
               WHEN offset_type = 'date' AND end_offset SIMILAR TO '\d{4}-\d\d-\d\d'
                   THEN epoch_us(try_cast(end_offset AS DATE))
               WHEN offset_type = 'timestamp'
                   AND end_offset SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                   THEN epoch_us(try_cast(end_offset AS TIMESTAMP))
           END AS exact,
           CASE
               WHEN NOT end_offset SIMILAR TO '[-+.eE\d]+' THEN NULL
               WHEN offset_type = 'float' THEN try_cast(end_offset AS FLOAT)::DOUBLE
               WHEN offset_type = 'double' THEN try_cast(end_offset AS DOUBLE)
           END AS floating,
           if(
               exact IS NOT NULL OR isfinite(floating),
               {'exact': coalesce(exact, 0), 'floating': coalesce(floating, 0)},
               NULL
           ) AS place
    FROM offset_log
)
SELECT stream_id, batch_no, batch_no - lag(batch_no) OVER in_stream - 1 AS n_skipped,
       CASE
           WHEN offset_type <> lag(offset_type) OVER in_stream THEN 'type_mismatch'
           WHEN place > lag(place) OVER in_stream THEN 'advanced'
           WHEN place = lag(place) OVER in_stream THEN 'same'
           WHEN place < lag(place) OVER in_stream THEN 'rewound'
           ELSE 'invalid'
       END AS outcome,
       CASE outcome WHEN 'advanced' THEN 1 WHEN 'same' THEN 0 WHEN 'rewound' THEN -1 END AS comparison
FROM entries
WINDOW in_stream AS (PARTITION BY stream_id ORDER BY batch_no)
QUALIFY n_skipped IS NOT NULL
