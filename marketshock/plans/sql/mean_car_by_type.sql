-- uses: labeled_events
SELECT event_type, avg("CAR_m1_p1") AS mean_car, count(*) AS n_events
FROM labeled_events WHERE event_type IS NOT NULL GROUP BY event_type
