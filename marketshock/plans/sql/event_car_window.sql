-- uses: aligned_events, abnormal_return_panel
-- Window -3 .. +3 calendar days around the trading day, by a range join.
SELECT a.event_id, a.ticker, a.trading_date,
       coalesce((SELECT sum(p."AR") FROM abnormal_return_panel p
                 WHERE p.ticker = a.ticker
                   AND p.date BETWEEN a.trading_date - 3 AND a.trading_date + 3), 0.0) AS car
FROM aligned_events a
