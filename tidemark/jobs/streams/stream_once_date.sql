-- The first date and the one after it.
SELECT row_id, row_date, account_id, amount
FROM source_rows
WHERE row_date <= (SELECT min(row_date) + 1 FROM source_rows)
