-- uses: event_ingest
SELECT event_id, ticker, event_date, recorded_at,
       CAST(CAST(recorded_at AS DATE) - event_date AS INTEGER) AS lag_days
FROM event_ingest
WHERE event_date IS NOT NULL AND CAST(recorded_at AS DATE) - event_date > 7
