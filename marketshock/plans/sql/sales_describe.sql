-- uses: clean_sales
SELECT count("Global_Sales") AS count, avg("Global_Sales") AS mean,
       stddev_samp("Global_Sales") AS std, min("Global_Sales") AS min,
       quantile_cont("Global_Sales", 0.25) AS q25, quantile_cont("Global_Sales", 0.5) AS q50,
       quantile_cont("Global_Sales", 0.75) AS q75, max("Global_Sales") AS max
FROM clean_sales
