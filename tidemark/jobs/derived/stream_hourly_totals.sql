-- Totals per UTC hour and kind.
SELECT date_trunc('hour', row_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, kind,
       count(*) AS n, sum(amount)::DECIMAL(24, 2) AS amount_sum
FROM source_rows
WHERE row_time IS NOT NULL
GROUP BY ALL
