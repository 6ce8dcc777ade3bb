-- uses:
-- The latest record of each event.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC) AS rn
  FROM game_events
) WHERE rn = 1
