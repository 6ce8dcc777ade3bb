-- uses: event_records
SELECT * FROM event_records
