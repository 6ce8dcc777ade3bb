-- uses: labeled_events
WITH v AS (SELECT "CAR_m1_p1" AS x FROM labeled_events
           WHERE "CAR_m1_p1" IS NOT NULL AND NOT isnan("CAR_m1_p1")),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd FROM v),
p AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h, (hi - lo) / 199 AS step FROM s
      WHERE n >= 2 AND sd > 0),
g AS (SELECT range AS k, lo + range * step AS gx, h, n FROM p, range(0, 200))
SELECT CAST(g.k AS INTEGER) AS point, g.gx AS x,
       sum(exp(-pow((g.gx - v.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.k, g.gx, g.h, g.n
