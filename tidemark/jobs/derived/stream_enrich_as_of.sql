-- The last version at or before each row's time, unless that deleted the account.
WITH versions AS (
    SELECT *
    FROM account_versions
    QUALIFY version_id = max(version_id) OVER (PARTITION BY account_id, updated_at)
)
SELECT r.row_id, r.account_id,
       if(is_deleted, NULL, v.version_id) AS version_id,
       if(is_deleted, NULL, v.tier) AS tier,
       if(is_deleted, NULL, v.credit_limit) AS credit_limit
FROM source_rows AS r
ASOF LEFT JOIN versions AS v ON r.account_id = v.account_id AND r.row_time >= v.updated_at
WHERE r.row_time IS NOT NULL
