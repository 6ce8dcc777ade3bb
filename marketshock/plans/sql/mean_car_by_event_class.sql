-- uses: labeled_events, event_class
SELECT c.event_class, count(*) AS n_events, count(l.trading_date) AS n_matched,
       avg(l."AR_event") AS mean_ar_event, avg(l."CAR_m1_p1") AS mean_car_m1_p1,
       avg(l."CAR_0_5") AS mean_car_0_5,
       count_if(l.impact_label = 'High') AS n_high,
       count_if(l.impact_label = 'Medium') AS n_medium,
       count_if(l.impact_label = 'Low') AS n_low
FROM labeled_events l JOIN event_class c ON l.event_id = c.event_id
GROUP BY c.event_class
