-- uses: labeled_events, market_model
SELECT l.ticker, count(*) AS n_events, count(l.trading_date) AS n_matched,
       avg(l."CAR_m1_p1") AS mean_car_m1_p1,
       count_if(l.impact_label = 'High') AS n_high,
       count_if(l.impact_label = 'Medium') AS n_medium,
       count_if(l.impact_label = 'Low') AS n_low,
       any_value(m.alpha) AS alpha, any_value(m.beta) AS beta
FROM labeled_events l LEFT JOIN market_model m ON l.ticker = m.ticker
WHERE l.ticker IS NOT NULL
GROUP BY l.ticker
