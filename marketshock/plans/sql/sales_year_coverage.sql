-- uses:
SELECT count(*) AS n_rows,
       CAST(min(year) FILTER (WHERE year IS NOT NULL AND NOT isnan(year)) AS INTEGER) AS min_year,
       CAST(max(year) FILTER (WHERE year IS NOT NULL AND NOT isnan(year)) AS INTEGER) AS max_year,
       count_if(year IS NULL OR isnan(year)) AS n_no_year,
       count_if(year IS NOT NULL AND NOT isnan(year) AND year >= 2013) AS n_from_2013
FROM title_sales
