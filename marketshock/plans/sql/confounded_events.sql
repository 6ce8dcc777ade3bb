-- uses: labeled_events
SELECT a.event_id, a.ticker, a.trading_date, count(*) AS n_overlapping,
       count(*) FILTER (b.trading_date = a.trading_date) AS n_same_day
FROM labeled_events a
JOIN labeled_events b ON a.ticker = b.ticker AND a.event_id <> b.event_id
  AND abs(a.trading_date - b.trading_date) <= 2
GROUP BY a.event_id, a.ticker, a.trading_date
