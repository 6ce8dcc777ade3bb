-- uses: aligned_events, event_day_metrics
SELECT a.*, m."AR" AS "AR_event", m."CAR_m1_p1", m."CAR_m5_p5",
       coalesce(m."CAR_0_1", 0.0) AS "CAR_0_1",
       coalesce(m."CAR_0_3", 0.0) AS "CAR_0_3",
       coalesce(m."CAR_0_5", 0.0) AS "CAR_0_5",
       CASE WHEN abs(m."CAR_m1_p1") > 0.03 THEN 'High'
            WHEN abs(m."CAR_m1_p1") > 0.01 THEN 'Medium' ELSE 'Low' END AS impact_label
FROM aligned_events a
LEFT JOIN event_day_metrics m ON a.ticker = m.ticker AND a.trading_date = m.date
