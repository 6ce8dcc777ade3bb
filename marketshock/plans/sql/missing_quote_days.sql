-- uses: price_panel
WITH m AS (SELECT DISTINCT date FROM price_panel WHERE ticker = '^GIX'),
s AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date
      FROM price_panel WHERE ticker <> '^GIX' GROUP BY ticker),
c AS (SELECT s.ticker, count(m.date) AS n_market_days
      FROM s LEFT JOIN m ON m.date BETWEEN s.first_date AND s.last_date GROUP BY s.ticker),
p AS (SELECT p.ticker, count(*) AS present FROM price_panel p JOIN m ON p.date = m.date
      WHERE p.ticker <> '^GIX' GROUP BY p.ticker)
SELECT s.ticker, s.first_date, s.last_date, c.n_market_days,
       c.n_market_days - coalesce(p.present, 0) AS n_missing
FROM s JOIN c ON s.ticker = c.ticker LEFT JOIN p ON s.ticker = p.ticker
