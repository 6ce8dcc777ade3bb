-- uses: labeled_events
SELECT * FROM (
  SELECT 'top' AS side,
         CAST(row_number() OVER (ORDER BY "CAR_m1_p1" DESC, event_id) AS INTEGER) AS rank,
         event_id, ticker, "CAR_m1_p1"
  FROM labeled_events WHERE "CAR_m1_p1" IS NOT NULL
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS side,
         CAST(row_number() OVER (ORDER BY "CAR_m1_p1" ASC, event_id) AS INTEGER) AS rank,
         event_id, ticker, "CAR_m1_p1"
  FROM labeled_events WHERE "CAR_m1_p1" IS NOT NULL
) WHERE rank <= 10
