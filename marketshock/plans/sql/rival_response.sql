-- uses: labeled_events, abnormal_return_panel
WITH days AS (
  SELECT DISTINCT ticker, trading_date FROM labeled_events WHERE trading_date IS NOT NULL
), cars AS (
  SELECT d.ticker, d.trading_date, r.ticker AS rival, sum(r."AR") AS car
  FROM days d JOIN abnormal_return_panel r ON r.date BETWEEN d.trading_date - 1 AND d.trading_date + 1
    AND r.ticker <> d.ticker AND r.ticker <> '^GIX' AND r."AR" IS NOT NULL
  GROUP BY ALL
)
SELECT e.event_id, e.ticker, e.trading_date, e."CAR_m1_p1", coalesce(c.n, 0) AS n_rivals, c.rival_car
FROM labeled_events e
LEFT JOIN (SELECT ticker, trading_date, count(*) AS n, avg(car) AS rival_car FROM cars GROUP BY ALL) c
  ON c.ticker = e.ticker AND c.trading_date = e.trading_date
WHERE e.trading_date IS NOT NULL
