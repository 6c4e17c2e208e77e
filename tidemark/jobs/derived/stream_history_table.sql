-- A version is valid until the next one of its account.
SELECT version_id, account_id, tier, credit_limit, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY account_id ORDER BY updated_at, version_id) AS valid_to
FROM account_versions
WHERE updated_at IS NOT NULL
QUALIFY NOT is_deleted
