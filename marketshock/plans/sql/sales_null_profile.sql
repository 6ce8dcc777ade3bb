-- uses:
WITH c AS (
  SELECT
    count_if(sale_rank IS NULL) AS sale_rank,
    count_if(title IS NULL OR title IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS title,
    count_if(platform IS NULL OR platform IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS platform,
    count_if(year IS NULL OR isnan(year)) AS year,
    count_if(genre IS NULL OR genre IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS genre,
    count_if(publisher IS NULL OR publisher IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS publisher,
    count_if(na_sales IS NULL OR isnan(na_sales)) AS na_sales,
    count_if(eu_sales IS NULL OR isnan(eu_sales)) AS eu_sales,
    count_if(jp_sales IS NULL OR isnan(jp_sales)) AS jp_sales,
    count_if(other_sales IS NULL OR isnan(other_sales)) AS other_sales,
    count_if(global_sales IS NULL OR isnan(global_sales)) AS global_sales
  FROM title_sales
), l AS (
  UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing FROM l
UNION ALL SELECT '_total', CAST(sum(n_missing) AS BIGINT) FROM l
