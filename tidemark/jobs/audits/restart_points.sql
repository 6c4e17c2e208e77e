-- A restart depends on the stream's last entry, and for a replay on the one before.
WITH entries AS (SELECT DISTINCT * FROM offset_log),
last_entries AS (
    SELECT * FROM entries QUALIFY batch_no = max(batch_no) OVER (PARTITION BY stream_id)
),
streams AS (
    SELECT stream_id,
           [
               o.option_value FOR o IN option_list
               IF lower(o.option_name) = 'startingoffset' AND o.option_value IS NOT NULL
           ][-1] AS start
    FROM stream_configs
)
SELECT s.stream_id,
       CASE
           WHEN l.batch_no IS NULL THEN 'start'
           WHEN l.committed_at IS NULL THEN 'replay'
           ELSE 'resume'
       END AS action,
       coalesce(l.batch_no + (action = 'resume')::INT, 0) AS next_batch_no,
       CASE
           WHEN action = 'resume' THEN l.end_offset
           WHEN action = 'start' OR l.batch_no = 0 THEN coalesce(start, 'earliest')
           ELSE p.end_offset
       END AS from_offset,
       if(action = 'replay', l.end_offset, NULL) AS to_offset
FROM streams AS s
LEFT JOIN last_entries AS l ON l.stream_id = s.stream_id
LEFT JOIN entries AS p ON p.stream_id = l.stream_id AND p.batch_no = l.batch_no - 1
