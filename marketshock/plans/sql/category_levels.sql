-- uses: labeled_events
WITH v AS (
  SELECT 'publisher' AS column_name, regexp_replace(coalesce(publisher, 'nan'), '^\s+|\s+$', '', 'g') AS level FROM labeled_events
  UNION ALL SELECT 'studio', regexp_replace(coalesce(studio, 'nan'), '^\s+|\s+$', '', 'g') FROM labeled_events
  UNION ALL SELECT 'event_type', regexp_replace(coalesce(event_type, 'nan'), '^\s+|\s+$', '', 'g') FROM labeled_events
  UNION ALL SELECT 'franchise', regexp_replace(coalesce(franchise, 'nan'), '^\s+|\s+$', '', 'g') FROM labeled_events
  UNION ALL SELECT 'sentiment', lower(regexp_replace(coalesce(sentiment, 'nan'), '^\s+|\s+$', '', 'g')) FROM labeled_events
), c AS (SELECT column_name, level, count(*) AS n_events FROM v GROUP BY 1, 2)
SELECT column_name, level, n_events,
       level = min(level) OVER (PARTITION BY column_name) AS dropped,
       column_name || '_' || level AS indicator_name
FROM c
