-- uses: labeled_events
WITH v AS (SELECT "AR_event" AS x FROM labeled_events WHERE "AR_event" IS NOT NULL AND NOT isnan("AR_event")),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM v),
b AS (
  SELECT CAST(CASE WHEN x < lo + (g - 1) * w THEN g - 1
                   WHEN g < 30 AND x >= lo + g * w THEN g + 1
                   ELSE g END AS INTEGER) AS bin, count(*) AS n
  FROM (SELECT x, lo, w, least(greatest(floor((x - lo) / w) + 1, 1), 30) AS g
        FROM v, (SELECT lo, hi, (hi - lo) / 30 AS w FROM s WHERE hi > lo))
  GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 30) AS bin_lo,
       CASE WHEN g.bin = 30 THEN s.hi ELSE s.lo + g.bin * ((s.hi - s.lo) / 30) END AS bin_hi,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM s, (SELECT range AS bin FROM range(1, 31)) g LEFT JOIN b ON b.bin = g.bin
WHERE s.n > 0 AND s.hi > s.lo
UNION ALL
SELECT 1, lo, hi, n FROM s WHERE n > 0 AND hi = lo
