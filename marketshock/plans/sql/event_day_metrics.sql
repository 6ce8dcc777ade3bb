-- uses: abnormal_return_panel
-- Every panel row with the sums of AR over calendar-day windows around it.
SELECT a.*,
  coalesce(sum("AR") OVER (PARTITION BY ticker ORDER BY date
     RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY FOLLOWING), 0) AS "CAR_m1_p1",
  coalesce(sum("AR") OVER (PARTITION BY ticker ORDER BY date
     RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 5 DAY FOLLOWING), 0) AS "CAR_m5_p5",
  coalesce(sum("AR") OVER (PARTITION BY ticker ORDER BY date
     RANGE BETWEEN CURRENT ROW AND INTERVAL 1 DAY FOLLOWING), 0) AS "CAR_0_1",
  coalesce(sum("AR") OVER (PARTITION BY ticker ORDER BY date
     RANGE BETWEEN CURRENT ROW AND INTERVAL 3 DAY FOLLOWING), 0) AS "CAR_0_3",
  coalesce(sum("AR") OVER (PARTITION BY ticker ORDER BY date
     RANGE BETWEEN CURRENT ROW AND INTERVAL 5 DAY FOLLOWING), 0) AS "CAR_0_5"
FROM abnormal_return_panel a
