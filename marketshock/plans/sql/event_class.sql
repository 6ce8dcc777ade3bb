-- uses: event_records
-- Ordered keyword rules from a lower-cased event type to an event class.
SELECT event_id, event_type,
  CASE
    WHEN contains(lower(event_type), 'release') THEN 'Release'
    WHEN contains(lower(event_type), 'trailer') OR contains(lower(event_type), 'screenshot')
      OR contains(lower(event_type), 'gameplay') OR contains(lower(event_type), 'reveal')
      THEN 'Trailer/Reveal'
    WHEN contains(lower(event_type), 'delay') THEN 'Delay'
    WHEN contains(lower(event_type), 'acquisition') OR contains(lower(event_type), 'm&a')
      OR contains(lower(event_type), 'codemasters') OR contains(lower(event_type), 'zynga')
      THEN 'Corporate Event'
    WHEN contains(lower(event_type), 'earn') THEN 'Earnings'
    WHEN contains(lower(event_type), 'lawsuit') OR contains(lower(event_type), 'scandal')
      OR contains(lower(event_type), 'controversy') THEN 'Controversy'
    WHEN contains(lower(event_type), 'leak') THEN 'Leak'
    WHEN contains(lower(event_type), 'hype') OR contains(lower(event_type), 'announce')
      OR contains(lower(event_type), 'confirm') THEN 'Major Announcement'
    ELSE 'Other'
  END AS event_class
FROM event_records
