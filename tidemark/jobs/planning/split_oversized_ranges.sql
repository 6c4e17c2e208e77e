-- Every time is carried down level by level, for as long as its range is over budget.
WITH RECURSIVE times AS (
    SELECT epoch_us(row_time) AS micros, count(*) AS ties
    FROM source_rows
    WHERE row_time IS NOT NULL
    GROUP BY ALL
),
descent AS (
    SELECT micros, ties, min(micros) OVER () - 1 AS a, max(micros) OVER () AS b, 0 AS depth,
           sum(ties) OVER () AS n
    FROM times
    UNION ALL
    SELECT *, sum(ties) OVER (PARTITION BY a)
    FROM (
        SELECT micros, ties, if(micros <= middle, a, middle) AS a,
               if(micros <= middle, middle, b) AS b, depth + 1
        FROM (SELECT *, a + (b - a) // 2 AS middle FROM descent) AS parent
        WHERE n > (SELECT (sum(ties) + 999) // 1000 FROM times) AND parent.b - parent.a > 1
    )
)
SELECT DISTINCT make_timestamptz(a) AS lo, make_timestamptz(b) AS hi, depth, n::BIGINT AS n
FROM descent
QUALIFY depth = max(depth) OVER (PARTITION BY micros)
