-- uses: labeled_events
SELECT lower(regexp_replace(sentiment, '^\s+|\s+$', '', 'g')) AS sentiment,
       count(*) AS n_events, avg("CAR_m1_p1") AS mean_car_m1_p1, avg("CAR_0_5") AS mean_car_0_5
FROM labeled_events GROUP BY 1
