-- uses:
SELECT sale_rank, global_sales, na_sales + eu_sales + jp_sales + other_sales AS regional_sum,
       global_sales - (na_sales + eu_sales + jp_sales + other_sales) AS difference
FROM title_sales
WHERE global_sales IS NOT NULL AND NOT isnan(global_sales)
  AND na_sales IS NOT NULL AND NOT isnan(na_sales) AND eu_sales IS NOT NULL AND NOT isnan(eu_sales)
  AND jp_sales IS NOT NULL AND NOT isnan(jp_sales)
  AND other_sales IS NOT NULL AND NOT isnan(other_sales)
  AND abs(global_sales - (na_sales + eu_sales + jp_sales + other_sales)) > 0.005
