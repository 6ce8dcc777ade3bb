-- uses: event_ingest, price_panel
SELECT ticker, count(*) AS n_events FROM event_ingest
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT DISTINCT ticker FROM price_panel)
GROUP BY ticker
