-- The running sum of each account in id order.
WITH running AS (
    SELECT account_id, row_id,
           sum(coalesce(amount, 0)) OVER (PARTITION BY account_id ORDER BY row_id) AS total
    FROM source_rows
    WHERE account_id IS NOT NULL
)
SELECT account_id, count(*) AS n, arg_max(total, row_id)::DECIMAL(24, 2) AS balance,
       min(total)::DECIMAL(24, 2) AS lowest_balance, max(row_id) AS last_row_id
FROM running
GROUP BY account_id
