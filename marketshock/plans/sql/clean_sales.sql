-- uses:
SELECT * FROM (
  SELECT title AS "Name", CAST(year AS INTEGER) AS "Year", publisher AS "Publisher",
         global_sales AS "Global_Sales"
  FROM title_sales
  WHERE year IS NOT NULL AND NOT isnan(year) AND year >= 2013
    AND publisher IN (SELECT publisher FROM listings WHERE kind = 'stock' AND publisher IS NOT NULL)
) WHERE "Name" IS NOT NULL AND "Year" IS NOT NULL AND "Publisher" IS NOT NULL
    AND "Global_Sales" IS NOT NULL AND NOT isnan("Global_Sales")
