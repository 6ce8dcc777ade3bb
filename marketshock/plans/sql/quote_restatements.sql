-- uses: quotes_norm
WITH r AS (
  SELECT ticker, trade_date, batch_id, adj_close_clean,
         row_number() OVER (PARTITION BY ticker, trade_date
                            ORDER BY loaded_at, batch_id, symbol) AS first_rn,
         row_number() OVER (PARTITION BY ticker, trade_date
                            ORDER BY loaded_at DESC, batch_id DESC, symbol DESC) AS last_rn
  FROM quotes_norm
)
SELECT ticker, trade_date, count(DISTINCT batch_id) AS n_batches,
       max(adj_close_clean) FILTER (WHERE first_rn = 1) AS first_adj_close,
       max(adj_close_clean) FILTER (WHERE last_rn = 1) AS current_adj_close
FROM r
GROUP BY ticker, trade_date
HAVING count(DISTINCT batch_id) >= 2
