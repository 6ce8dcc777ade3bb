-- uses: event_records
SELECT impact_expectation_manual AS value, count(*) AS n_events
FROM event_records
WHERE lower(regexp_replace(impact_expectation_manual, '^\s+|\s+$', '', 'g')) IS NULL
   OR lower(regexp_replace(impact_expectation_manual, '^\s+|\s+$', '', 'g')) NOT IN ('low', 'medium', 'high')
GROUP BY impact_expectation_manual
