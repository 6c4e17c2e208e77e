-- A row is missed unless it lies above all that earlier polls saw.
WITH polled AS (
    SELECT row_id, row_time, (epoch_us(visible_at) + 3599999999) // 3600000000 AS poll
    FROM source_rows
),
marked AS (
    SELECT *, max(row_time) OVER earlier_polls AS committed_end
    FROM polled
    WINDOW earlier_polls AS (ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, make_timestamptz(poll * 3600000000) AS first_poll, committed_end,
       CASE
           WHEN row_time IS NULL THEN 'null_offset'
           WHEN row_time = committed_end THEN 'tie'
           ELSE 'below'
       END AS reason
FROM marked
WHERE row_time IS NULL OR row_time <= committed_end
