-- uses: labeled_events
SELECT event_id, trading_date, "CAR_m1_p1", "CAR_m5_p5", "CAR_0_1", "CAR_0_3", "CAR_0_5",
       impact_label
FROM labeled_events
