-- uses: aligned_events
SELECT event_id, ticker, event_date, trading_date,
       CAST(event_date - trading_date AS INTEGER) AS gap_days
FROM aligned_events
WHERE trading_date IS NOT NULL AND trading_date < event_date
