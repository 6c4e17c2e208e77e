-- A row is lost if it is at least the lag behind what earlier polls saw.
WITH polled AS (
    SELECT row_id, row_time, (epoch_us(visible_at) + 3599999999) // 3600000000 AS poll
    FROM source_rows
),
marked AS (
    SELECT *, max(row_time) OVER earlier_polls AS committed_end
    FROM polled
    WINDOW earlier_polls AS (ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT lag_seconds, count(row_time) AS n_rows,
       count(*) FILTER (row_time <= committed_end - to_seconds(lag_seconds)) AS n_lost
FROM unnest([0, 60, 3600, 21600, 86400, 432000]::BIGINT[]) AS lags (lag_seconds)
LEFT JOIN marked ON true
GROUP BY lag_seconds
