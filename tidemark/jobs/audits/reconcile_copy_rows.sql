-- Every copy of an id is compared with its source row.
WITH due AS (
    SELECT row_id, account_id, row_time, amount
    FROM source_rows
    WHERE row_id <= (SELECT max(row_id) FROM landed_rows)
)
SELECT row_id,
       CASE
           WHEN count(c.row_id) = 0 THEN 'missing'
           WHEN count(s.row_id) = 0 THEN 'extra'
           WHEN bool_or(
               s.account_id IS DISTINCT FROM c.account_id
               OR s.row_time IS DISTINCT FROM c.row_time
               OR s.amount IS DISTINCT FROM c.amount
           ) THEN 'changed'
           WHEN count(*) > 1 THEN 'repeated'
       END AS problem,
       count(c.row_id) AS n_copies
FROM due AS s FULL JOIN landed_rows AS c USING (row_id)
GROUP BY row_id
HAVING problem IS NOT NULL
