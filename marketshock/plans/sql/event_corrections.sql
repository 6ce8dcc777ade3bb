-- uses:
WITH d AS (SELECT DISTINCT event_id, recorded_at, sentiment FROM game_events),
s AS (
  SELECT event_id, count(*) AS n_records, min(recorded_at) AS first_recorded_at,
         max(recorded_at) AS last_recorded_at
  FROM d GROUP BY event_id HAVING count(*) >= 2
)
SELECT s.event_id, s.n_records, s.first_recorded_at, s.last_recorded_at,
       f.sentiment IS DISTINCT FROM l.sentiment AS sentiment_changed
FROM s
JOIN d f ON f.event_id = s.event_id AND f.recorded_at = s.first_recorded_at
JOIN d l ON l.event_id = s.event_id AND l.recorded_at = s.last_recorded_at
