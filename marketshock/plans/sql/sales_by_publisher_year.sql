-- uses: clean_sales
SELECT "Publisher", "Year", count(*) AS n_rows, sum("Global_Sales") AS total_global_sales
FROM clean_sales GROUP BY "Publisher", "Year"
