-- uses: quotes_norm
SELECT ticker AS symbol, trade_date, open, high, low, close, adj_close_clean AS adj_close,
       volume, batch_id, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                               ORDER BY loaded_at DESC, batch_id DESC, symbol DESC) AS rn
  FROM quotes_norm
) WHERE rn = 1
