-- The whole snapshot, and then every row above its newest time.
WITH seed AS (
    SELECT row_id, row_time, amount
    FROM source_rows
    WHERE visible_at <= TIMESTAMPTZ '2025-03-18 12:00:00+00'
)
SELECT *, 'snapshot' AS phase FROM seed
UNION ALL
SELECT row_id, row_time, amount, 'stream'
FROM source_rows
WHERE row_time > (SELECT coalesce(max(row_time), '-infinity') FROM seed)
