-- uses: labeled_events, ml_numeric_features
SELECT event_id, 'is_flagship_studio' AS feature, CAST("is_flagship_studio" AS DOUBLE) AS value FROM ml_numeric_features
UNION ALL
SELECT event_id, 'market_return' AS feature, CAST("market_return" AS DOUBLE) AS value FROM ml_numeric_features
UNION ALL
SELECT event_id, 'AR_event' AS feature, CAST("AR_event" AS DOUBLE) AS value FROM ml_numeric_features
UNION ALL
SELECT event_id, 'CAR_0_1' AS feature, CAST("CAR_0_1" AS DOUBLE) AS value FROM ml_numeric_features
UNION ALL
SELECT event_id, 'CAR_m1_p1' AS feature, CAST("CAR_m1_p1" AS DOUBLE) AS value FROM ml_numeric_features
UNION ALL
SELECT event_id, 'CAR_0_3' AS feature, CAST("CAR_0_3" AS DOUBLE) AS value FROM ml_numeric_features
UNION ALL
SELECT event_id, 'CAR_0_5' AS feature, CAST("CAR_0_5" AS DOUBLE) AS value FROM ml_numeric_features
UNION ALL
SELECT event_id, 'CAR_m5_p5' AS feature, CAST("CAR_m5_p5" AS DOUBLE) AS value FROM ml_numeric_features
UNION ALL
SELECT event_id, 'publisher_' || publisher, 1.0 FROM labeled_events
WHERE event_id IN (SELECT event_id FROM ml_numeric_features) AND publisher > (SELECT min(publisher) FROM labeled_events)
UNION ALL
SELECT event_id, 'studio_' || studio, 1.0 FROM labeled_events
WHERE event_id IN (SELECT event_id FROM ml_numeric_features) AND studio > (SELECT min(studio) FROM labeled_events)
UNION ALL
SELECT event_id, 'event_type_' || event_type, 1.0 FROM labeled_events
WHERE event_id IN (SELECT event_id FROM ml_numeric_features) AND event_type > (SELECT min(event_type) FROM labeled_events)
UNION ALL
SELECT event_id, 'franchise_' || franchise, 1.0 FROM labeled_events
WHERE event_id IN (SELECT event_id FROM ml_numeric_features) AND franchise > (SELECT min(franchise) FROM labeled_events)
UNION ALL
SELECT event_id, 'sentiment_' || sentiment, 1.0 FROM labeled_events
WHERE event_id IN (SELECT event_id FROM ml_numeric_features) AND sentiment > (SELECT min(sentiment) FROM labeled_events)
