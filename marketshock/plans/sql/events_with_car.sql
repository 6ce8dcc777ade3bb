-- uses: aligned_events, event_day_metrics
SELECT a.*, m."AR" AS "AR_event", m."CAR_m1_p1", m."CAR_m5_p5"
FROM aligned_events a
LEFT JOIN event_day_metrics m ON a.ticker = m.ticker AND a.trading_date = m.date
