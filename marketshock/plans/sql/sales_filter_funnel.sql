-- uses:
WITH f AS (
  SELECT (year IS NOT NULL AND NOT isnan(year) AND year >= 2013) AS s1,
         publisher IN (SELECT publisher FROM listings WHERE kind = 'stock' AND publisher IS NOT NULL) AS s2,
         (title IS NOT NULL AND publisher IS NOT NULL AND global_sales IS NOT NULL
          AND NOT isnan(global_sales)) AS s3
  FROM title_sales
), c AS (
  SELECT count(*) AS c0, count_if(s1) AS c1, count_if(s1 AND s2) AS c2,
         count_if(s1 AND s2 AND s3) AS c3 FROM f
)
SELECT 0 AS step_no, 'input' AS step, c0 AS rows_left, 0 AS rows_dropped FROM c
UNION ALL SELECT 1, 'min_year', c1, c0 - c1 FROM c
UNION ALL SELECT 2, 'listed_publisher', c2, c1 - c2 FROM c
UNION ALL SELECT 3, 'complete', c3, c2 - c3 FROM c
