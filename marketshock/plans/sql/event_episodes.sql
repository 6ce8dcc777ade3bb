-- uses: labeled_events, abnormal_return_panel
WITH days AS (
  SELECT ticker, trading_date, count(*) AS n,
         coalesce(trading_date - lag(trading_date) OVER (PARTITION BY ticker ORDER BY trading_date) > 2, true) AS starts
  FROM labeled_events WHERE trading_date IS NOT NULL GROUP BY ticker, trading_date
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ticker ORDER BY trading_date) AS episode FROM days
), episodes AS (
  SELECT ticker, min(trading_date) - 1 AS start_date, max(trading_date) + 1 AS end_date, sum(n)::BIGINT AS n_events
  FROM numbered GROUP BY ticker, episode
)
SELECT *, coalesce((SELECT sum("AR") FROM abnormal_return_panel r WHERE r.ticker = e.ticker
                    AND r.date BETWEEN e.start_date AND e.end_date), 0) AS car
FROM episodes e
