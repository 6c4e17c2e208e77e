-- The second pass adds the rows above the end of the first, and the third adds none.
WITH offsets AS (
    SELECT 'source_rows' AS table_name, row_id AS place, visible_at FROM source_rows
    UNION ALL
    SELECT 'account_versions', epoch_us(updated_at), visible_at FROM account_versions
    UNION ALL
    SELECT 'daily_postings', epoch_us(posting_date), visible_at FROM daily_postings
),
copied AS (
    SELECT table_name, visible_at <= TIMESTAMPTZ '2025-03-18 12:00:00+00' AS is_early,
           CASE
               WHEN is_early THEN 1
               WHEN place <= max(place) FILTER (is_early) OVER (PARTITION BY table_name) THEN NULL
               ELSE 2
           END AS round_no
    FROM offsets
    WHERE place IS NOT NULL
)
SELECT table_name, round_no, count(is_early) AS n_added,
       sum(count(is_early)) OVER (PARTITION BY table_name ORDER BY round_no)::BIGINT AS n_total
FROM unnest(['source_rows', 'account_versions', 'daily_postings']) AS tables (table_name)
CROSS JOIN unnest([1, 2, 3]) AS passes (round_no)
LEFT JOIN copied USING (table_name, round_no)
GROUP BY table_name, round_no
