-- A pause of more than half an hour begins a new session.
WITH starts AS (
    SELECT account_id, row_time, amount,
           row_time > lag(row_time) OVER by_time + INTERVAL 30 MINUTE AS is_start
    FROM source_rows
    WHERE account_id IS NOT NULL AND row_time IS NOT NULL
    WINDOW by_time AS (PARTITION BY account_id ORDER BY row_time)
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY account_id ORDER BY row_time) AS number
    FROM starts
)
SELECT account_id, min(row_time) AS first_time, max(row_time) AS last_time, count(*) AS n,
       sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM numbered
GROUP BY account_id, number
