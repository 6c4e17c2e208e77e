-- The lower end is left out, and the upper end kept.
SELECT row_id, row_time, account_id, amount
FROM source_rows
WHERE row_time > TIMESTAMPTZ '2025-03-08 00:00:00+00'
  AND row_time <= TIMESTAMPTZ '2025-03-15 00:00:00+00'
  AND kind = 'charge'
