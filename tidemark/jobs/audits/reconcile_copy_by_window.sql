-- A window matches when the sorted rows of both sides are the same list.
WITH due AS (
    SELECT row_id, account_id, row_time, amount
    FROM source_rows
    WHERE row_id <= (SELECT max(row_id) FROM landed_rows)
),
sides AS (
    SELECT *, false AS is_copy FROM due
    UNION ALL
    SELECT row_id, account_id, row_time, amount, true FROM landed_rows
),
grid AS (
    SELECT min(row_id) AS oldest, greatest((max(row_id) - min(row_id) + 199) // 200, 1) AS step
    FROM sides
),
placed AS (
    SELECT greatest(row_id - oldest - 1, 0) // step AS window_no, is_copy, amount,
           row(row_id, account_id, row_time, amount)::VARCHAR AS content
    FROM sides, grid
)
SELECT window_no, count(*) FILTER (NOT is_copy) AS source_n, count(*) FILTER (is_copy) AS copy_n,
       (sum(amount) FILTER (NOT is_copy))::DECIMAL(24, 2) AS source_sum,
       (sum(amount) FILTER (is_copy))::DECIMAL(24, 2) AS copy_sum,
       list(content ORDER BY content) FILTER (is_copy)
           IS NOT DISTINCT FROM list(content ORDER BY content) FILTER (NOT is_copy) AS matches
FROM placed
GROUP BY window_no
