-- uses: quote_upsert
-- Listed stocks and indices over 2015-01-01 (inclusive) to 2020-01-01 (exclusive).
SELECT trade_date AS date, symbol AS ticker, close AS adj_close
FROM quote_upsert
WHERE symbol IN (SELECT symbol FROM listings WHERE kind IN ('stock', 'index'))
  AND trade_date >= DATE '2015-01-01' AND trade_date < DATE '2020-01-01'
