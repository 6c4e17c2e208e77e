-- The first 24 hours, both ends included.
SELECT row_id, row_time, account_id, amount
FROM source_rows
WHERE row_time <= (SELECT min(row_time) + INTERVAL 24 HOUR FROM source_rows)
