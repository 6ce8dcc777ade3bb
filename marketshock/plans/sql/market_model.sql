-- uses: return_panel
WITH c AS (
  SELECT ticker,
         CASE WHEN "return" IS NOT NULL AND market_return IS NOT NULL THEN "return" END AS y,
         CASE WHEN "return" IS NOT NULL AND market_return IS NOT NULL THEN market_return END AS x
  FROM return_panel
), s AS (
  SELECT ticker, count(x) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b,
         min(x) AS xmin, max(x) AS xmax, avg(y) AS ymean
  FROM c GROUP BY ticker
)
SELECT ticker,
       CASE WHEN n = 0 THEN NULL WHEN xmin = xmax THEN ymean / (1 + xmin * xmin) ELSE a END AS alpha,
       CASE WHEN n = 0 THEN NULL WHEN xmin = xmax THEN xmin * ymean / (1 + xmin * xmin) ELSE b END AS beta
FROM s
