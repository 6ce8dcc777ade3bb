-- uses: labeled_events
SELECT event_id, event_date, trading_date, ticker, event_type, sentiment, "CAR_m1_p1",
       impact_label
FROM labeled_events
