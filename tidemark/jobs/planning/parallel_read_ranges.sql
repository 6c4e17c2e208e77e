-- Sixteen pieces of every day, cut at whole microseconds.
WITH RECURSIVE times AS (SELECT epoch_us(row_time) AS micros FROM source_rows),
bounds AS (
    SELECT min(micros) AS oldest, max(micros) AS newest, 86400000000 AS step
    FROM times
),
batches AS (
    SELECT 0::BIGINT AS window_no, oldest AS lo, least(oldest + step, newest) AS hi
    FROM bounds
    WHERE oldest <= newest
    UNION ALL
    SELECT window_no + 1, hi, least(hi + step, newest)
    FROM batches, bounds
    WHERE hi < newest
),
pieces AS (
    SELECT window_no, piece_no::INT AS piece_no, lo + piece_no * (hi - lo) // 16 AS a,
           lo + (piece_no + 1) * (hi - lo) // 16 AS b
    FROM batches, range(16) AS numbers (piece_no)
)
SELECT window_no, piece_no, make_timestamptz(a) AS lo, make_timestamptz(b) AS hi, count(micros) AS n
FROM pieces LEFT JOIN times ON micros > a - (window_no + piece_no = 0)::INT AND micros <= b
GROUP BY ALL
