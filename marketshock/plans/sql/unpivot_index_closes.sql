-- uses:
SELECT trade_date AS date, 'GIX' AS ticker, "GIX" AS adj_close FROM index_closes
UNION ALL SELECT trade_date, 'GVX', "GVX" FROM index_closes
UNION ALL SELECT trade_date, 'GTX', "GTX" FROM index_closes
UNION ALL SELECT trade_date, 'HWX', "HWX" FROM index_closes
UNION ALL SELECT trade_date, 'OLDX', "OLDX" FROM index_closes
