-- Each candidate range is planned from the rows by itself.
WITH distances AS (
    SELECT epoch_us(row_time) - min(epoch_us(row_time)) OVER () AS micros
    FROM source_rows
    WHERE row_time IS NOT NULL
),
batches AS (
    SELECT range_seconds, greatest(micros - 1, 0) // (range_seconds * 1000000) AS batch_no,
           count(*) AS n
    FROM distances, unnest([60, 900, 3600, 21600, 86400, 604800]::BIGINT[]) AS r (range_seconds)
    GROUP BY ALL
)
SELECT range_seconds, max(batch_no) + 1 AS n_batches, max(batch_no) + 1 - count(*) AS n_empty,
       max(n) AS max_rows, first(batch_no ORDER BY n DESC, batch_no) AS fullest_batch_no
FROM batches
GROUP BY range_seconds
