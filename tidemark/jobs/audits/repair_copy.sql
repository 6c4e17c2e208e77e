-- The due source rows, each with what the copy held for it.
WITH due AS (
    SELECT row_id, account_id, row_time, amount
    FROM source_rows
    WHERE row_id <= (SELECT max(row_id) FROM landed_rows)
)
SELECT s.row_id, s.account_id, s.row_time, s.amount,
       CASE
           WHEN count(c.row_id) = 0 THEN 'inserted'
           WHEN count(*) > 1 OR bool_or(
               s.account_id IS DISTINCT FROM c.account_id
               OR s.row_time IS DISTINCT FROM c.row_time
               OR s.amount IS DISTINCT FROM c.amount
           ) THEN 'rewritten'
           ELSE 'kept'
       END AS action
FROM due AS s LEFT JOIN landed_rows AS c USING (row_id)
GROUP BY s.row_id, s.account_id, s.row_time, s.amount
