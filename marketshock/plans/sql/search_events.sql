-- uses: labeled_events
-- Event ids of 2019 and 2020, matched without regard to case.
SELECT event_id, ticker, event_date, trading_date, "CAR_m1_p1", impact_label
FROM labeled_events WHERE regexp_matches(event_id, '_20(19|20)_', 'i')
