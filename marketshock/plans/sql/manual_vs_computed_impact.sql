-- uses: labeled_events
SELECT lower(regexp_replace(impact_expectation_manual, '^\s+|\s+$', '', 'g')) AS manual,
       impact_label, count(*) AS n_events
FROM labeled_events GROUP BY 1, 2
