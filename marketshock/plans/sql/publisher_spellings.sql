-- uses: event_ingest
SELECT ticker, count(DISTINCT publisher) AS n_spellings,
       list_sort(list(DISTINCT publisher)) AS spellings
FROM event_ingest
WHERE ticker IS NOT NULL AND publisher IS NOT NULL
GROUP BY ticker HAVING count(DISTINCT publisher) >= 2
