-- uses: labeled_events, abnormal_return_panel
WITH days AS (
  SELECT a.ticker, a.date, abs(coalesce(sum(b."AR"), 0.0)) AS size
  FROM abnormal_return_panel a
  LEFT JOIN abnormal_return_panel b ON a.ticker = b.ticker AND b.date BETWEEN a.date - 1 AND a.date + 1
  GROUP BY a.ticker, a.date)
SELECT e.event_id, e.ticker, e.trading_date, e."CAR_m1_p1", count(*) AS n_days,
       count(*) FILTER (d.size > abs(e."CAR_m1_p1") - 1e-12) AS n_as_large,
       (count(*) FILTER (d.size > abs(e."CAR_m1_p1") - 1e-12) + 1) / (count(*) + 1) AS p_value
FROM labeled_events e JOIN days d ON d.ticker = e.ticker AND d.date <> e.trading_date
GROUP BY e.event_id, e.ticker, e.trading_date, e."CAR_m1_p1"
