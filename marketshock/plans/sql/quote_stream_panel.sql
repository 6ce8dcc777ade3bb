-- uses: quote_upsert
SELECT trade_date AS date, symbol AS ticker, adj_close FROM quote_upsert
