-- The distances between neighbouring distinct times, widest first.
WITH gaps AS (
    SELECT lag(row_time) OVER (ORDER BY row_time) AS gap_start, row_time AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros
    FROM (SELECT DISTINCT row_time FROM source_rows WHERE row_time IS NOT NULL)
)
SELECT row_number() OVER (ORDER BY gap_micros DESC, gap_start)::INT AS gap_rank, *
FROM gaps
WHERE gap_start IS NOT NULL
QUALIFY gap_rank <= 100
