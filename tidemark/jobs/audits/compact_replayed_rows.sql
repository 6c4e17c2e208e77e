-- The last write of each id.
SELECT row_id, account_id, row_time, amount, batch_no, landed_at,
       count(DISTINCT landed_at) OVER by_id AS n_writes, count(*) OVER by_id AS n_copies
FROM landed_rows
WINDOW by_id AS (PARTITION BY row_id)
QUALIFY row_number() OVER (by_id ORDER BY landed_at DESC) = 1
