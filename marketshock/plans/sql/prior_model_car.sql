-- uses: aligned_events, return_panel
WITH past AS (
  SELECT a.event_id, count(r.date) AS n_days, regr_intercept(r."return", r.market_return) AS a,
         regr_slope(r."return", r.market_return) AS b, min(r.market_return) AS c,
         min(r.market_return) = max(r.market_return) AS constant, avg(r."return") AS y
  FROM aligned_events a
  LEFT JOIN return_panel r ON r.ticker = a.ticker AND r."return" IS NOT NULL AND r.market_return IS NOT NULL
    AND r.date BETWEEN a.trading_date - 365 AND a.trading_date - 6
  WHERE a.trading_date IS NOT NULL GROUP BY a.event_id
), model AS (
  SELECT event_id, n_days, CASE WHEN constant THEN y / (1 + c * c) ELSE a END AS alpha,
         CASE WHEN constant THEN c * y / (1 + c * c) ELSE b END AS beta FROM past
)
SELECT a.event_id, a.ticker, a.trading_date, m.n_days, m.alpha, m.beta,
       a."return" - (m.alpha + m.beta * a.market_return) AS "AR_event",
       coalesce((SELECT sum(r."return" - (m.alpha + m.beta * r.market_return)) FROM return_panel r
                 WHERE r.ticker = a.ticker AND r.date BETWEEN a.trading_date - 1 AND a.trading_date + 1), 0) AS "CAR_m1_p1"
FROM aligned_events a JOIN model m USING (event_id)
