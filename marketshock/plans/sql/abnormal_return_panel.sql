-- uses: return_panel, market_model
SELECT r.date, r.ticker, r.adj_close, r."return", r.market_return,
       m.alpha + m.beta * r.market_return AS expected_return,
       r."return" - (m.alpha + m.beta * r.market_return) AS "AR"
FROM return_panel r LEFT JOIN market_model m ON r.ticker = m.ticker
