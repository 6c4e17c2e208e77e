-- Each row belongs to the first batch whose end reaches it.
WITH RECURSIVE segment_orders AS (
    SELECT o_orderkey, c_name, o_orderdate
    FROM orders JOIN customer ON o_custkey = c_custkey
    WHERE c_mktsegment = 'BUILDING'
),
bounds AS (
    SELECT min(o_orderdate) AS oldest, max(o_orderdate) AS newest, INTERVAL 8760 HOUR AS step
    FROM segment_orders
),
batches AS (
    SELECT 0::BIGINT AS batch_no, oldest AS lo, least(oldest + step, newest) AS hi
    FROM bounds
    WHERE oldest <= newest
    UNION ALL
    SELECT batch_no + 1, hi, least(hi + step, newest)
    FROM batches, bounds
    WHERE hi < newest
)
SELECT o_orderkey, c_name, o_orderdate, batch_no
FROM segment_orders ASOF JOIN batches ON o_orderdate <= hi
