WITH offsets AS (
    SELECT 'row_id' AS offset_column, row_id > min(row_id) OVER () + 5000000000 AS is_pending
    FROM source_rows
    UNION ALL
    SELECT 'row_time', row_time > min(row_time) OVER () + INTERVAL 168 HOURS
    FROM source_rows
    UNION ALL
    SELECT 'row_date', row_date > min(row_date) OVER () + INTERVAL 1 MONTH
    FROM source_rows
)
SELECT
    offset_column,
    0::BIGINT AS batch_no,
    if(bool_or(is_pending), 'lagging', 'caught_up') AS status,
    count(*) FILTER (is_pending) AS n_pending
FROM offsets
WHERE is_pending IS NOT NULL
GROUP BY offset_column
