-- Dates are taken one by one, and one that does not fit begins the next window.
WITH RECURSIVE days AS MATERIALIZED (
    SELECT posting_date, count(*) AS n, row_number() OVER (ORDER BY posting_date) AS day_no,
           (sum(count(*)) OVER () + 99) // 100 AS budget
    FROM daily_postings
    WHERE posting_date IS NOT NULL
    GROUP BY posting_date
),
filled AS (
    SELECT day_no, 0::BIGINT AS window_no, n AS so_far FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.day_no, window_no + (so_far + n > budget)::INT, if(so_far + n > budget, n, so_far + n)
    FROM filled JOIN days ON days.day_no = filled.day_no + 1
)
SELECT window_no, min(posting_date) AS first_date, max(posting_date) AS last_date,
       max(so_far) AS n, max(so_far) > max(budget) AS over_budget
FROM filled JOIN days USING (day_no)
GROUP BY window_no
