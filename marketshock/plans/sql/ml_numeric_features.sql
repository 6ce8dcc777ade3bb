-- uses: labeled_events
SELECT event_id,
  CAST(CASE
    WHEN regexp_replace(is_flagship_studio, '^\s+|\s+$', '', 'g') IS NULL
      OR regexp_replace(is_flagship_studio, '^\s+|\s+$', '', 'g') = '' THEN 0
    WHEN regexp_replace(is_flagship_studio, '^\s+|\s+$', '', 'g') IN ('1', '1.0') THEN 1
    WHEN regexp_replace(is_flagship_studio, '^\s+|\s+$', '', 'g') = '0' THEN 0
    ELSE error('flag value outside blank, 0, 1, 1.0') END AS BIGINT) AS is_flagship_studio,
  market_return, "AR_event", "CAR_0_1", "CAR_m1_p1", "CAR_0_3", "CAR_0_5", "CAR_m5_p5",
  lower(regexp_replace(impact_label, '^\s+|\s+$', '', 'g')) AS impact_label,
  CAST(CASE lower(regexp_replace(impact_label, '^\s+|\s+$', '', 'g'))
       WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS BIGINT) AS impact_label_num
FROM labeled_events
WHERE market_return IS NOT NULL AND "AR_event" IS NOT NULL AND "CAR_0_1" IS NOT NULL
  AND "CAR_m1_p1" IS NOT NULL AND "CAR_0_3" IS NOT NULL AND "CAR_0_5" IS NOT NULL
  AND "CAR_m5_p5" IS NOT NULL
