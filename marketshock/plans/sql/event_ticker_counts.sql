-- uses: event_ingest
SELECT ticker, count(*) AS n_events FROM event_ingest GROUP BY ticker
