-- uses: labeled_events
WITH v AS (
  SELECT coalesce(contains(is_flagship_studio, '1'), false) AS g, "CAR_m1_p1" AS x
  FROM labeled_events WHERE "CAR_m1_p1" IS NOT NULL
), q AS (
  SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY g
)
SELECT q.g AS is_flagship, q.n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON q.g = v.g
GROUP BY q.g, q.n, q.q1, q.median, q.q3
