-- The whole table is rebuilt at every midnight, and the polls are played in turn.
WITH RECURSIVE versions AS (
    SELECT *, (epoch_us(visible_at) + 86399999999) // 86400000000 AS first_poll
    FROM account_versions
),
polls AS (
    SELECT first_poll AS poll, row_number() OVER (ORDER BY first_poll) AS poll_no
    FROM versions
    GROUP BY first_poll
),
held AS MATERIALIZED (
    SELECT poll_no, account_id, version_id, updated_at
    FROM polls JOIN versions ON first_poll <= poll
    QUALIFY version_id = max(version_id) OVER (PARTITION BY poll_no, account_id) AND NOT is_deleted
),
marks AS (
    SELECT 1::BIGINT AS poll_no, TIMESTAMPTZ '-infinity' AS mark
    UNION ALL
    SELECT poll_no + 1,
           greatest(mark, (SELECT max(updated_at) FROM held WHERE held.poll_no = marks.poll_no))
    FROM marks
    WHERE poll_no < (SELECT count(*) FROM polls)
)
SELECT account_id, max(version_id) FILTER (updated_at > mark) AS replica_version_id,
       max(version_id) FILTER (poll_no = (SELECT count(*) FROM polls)) AS source_version_id,
       CASE
           WHEN replica_version_id IS NULL THEN 'missing'
           WHEN source_version_id IS NULL THEN 'deleted'
           ELSE 'stale'
       END AS drift
FROM held JOIN marks USING (poll_no)
GROUP BY account_id
HAVING replica_version_id IS DISTINCT FROM source_version_id
