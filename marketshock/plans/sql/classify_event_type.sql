-- uses: event_class
SELECT event_id, event_type, event_class FROM event_class
