-- uses: labeled_events
SELECT l.event_id, l.trading_date, i."GVX" AS gvx, l."CAR_m1_p1"
FROM labeled_events l LEFT JOIN index_closes i ON i.trade_date = l.trading_date
WHERE l.trading_date IS NOT NULL
