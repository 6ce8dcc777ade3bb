-- uses: labeled_events, event_class
SELECT a.event_id, c.event_class, a.trading_date,
       (SELECT count(*) FROM labeled_events b JOIN event_class d ON b.event_id = d.event_id
        WHERE d.event_class = c.event_class AND b.trading_date <= a.trading_date - 2) AS n_past,
       (SELECT avg(b."CAR_m1_p1") FROM labeled_events b JOIN event_class d ON b.event_id = d.event_id
        WHERE d.event_class = c.event_class AND b.trading_date <= a.trading_date - 2) AS expected_car,
       a."CAR_m1_p1"
FROM labeled_events a JOIN event_class c ON a.event_id = c.event_id
WHERE a.trading_date IS NOT NULL
