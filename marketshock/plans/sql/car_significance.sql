-- uses: labeled_events, event_class
SELECT c.event_class, count(l."CAR_m1_p1") AS n, avg(l."CAR_m1_p1") AS mean_car,
       stddev_samp(l."CAR_m1_p1") AS std_car,
       CASE WHEN count(l."CAR_m1_p1") >= 2 AND stddev_samp(l."CAR_m1_p1") > 0
            THEN avg(l."CAR_m1_p1") / (stddev_samp(l."CAR_m1_p1") / sqrt(count(l."CAR_m1_p1")))
       END AS t_stat
FROM labeled_events l JOIN event_class c ON l.event_id = c.event_id
WHERE l."CAR_m1_p1" IS NOT NULL
GROUP BY c.event_class
