-- uses: labeled_events
SELECT impact_label, count(*) AS n_events FROM labeled_events GROUP BY impact_label
