-- uses: quote_stream_panel
WITH f AS (
  SELECT date, ticker, adj_close,
         last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM quote_stream_panel
), r AS (
  SELECT date, ticker, adj_close,
         CASE WHEN lag(f) OVER (PARTITION BY ticker ORDER BY date) <> 0
              THEN f / lag(f) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS "return"
  FROM f
)
SELECT r.date, r.ticker, r.adj_close, r."return", m."return" AS market_return
FROM r LEFT JOIN (SELECT date, "return" FROM r WHERE ticker = '^GIX') m ON r.date = m.date
