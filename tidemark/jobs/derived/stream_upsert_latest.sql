-- Each account's last version, unless that deleted it.
SELECT account_id, version_id, updated_at, tier, credit_limit, display_name
FROM account_versions
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, version_id DESC) = 1
    AND NOT is_deleted
