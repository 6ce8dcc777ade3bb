-- uses:
SELECT trade_date AS date, "GVX" AS value FROM index_closes
