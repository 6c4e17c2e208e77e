-- Within a run, the rank among all rows and the rank among missing rows rise together.
WITH due AS (
    SELECT row_id, account_id, row_time, amount
    FROM source_rows
    WHERE row_id <= (SELECT max(row_id) FROM landed_rows)
),
neighbours AS (
    SELECT row_id, lag(row_id) OVER by_id AS previous_id, row_number() OVER by_id AS place
    FROM due
    WINDOW by_id AS (ORDER BY row_id)
),
missing AS (
    SELECT row_id, previous_id, place - row_number() OVER (ORDER BY row_id) AS run
    FROM neighbours ANTI JOIN landed_rows USING (row_id)
)
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       first(previous_id ORDER BY row_id) AS after_row_id, count(*) AS n
FROM missing
GROUP BY run
