-- uses: event_ingest
SELECT e.event_id, e.ticker, e.game, count(s.sale_rank) AS n_sales_rows,
       sum(CASE WHEN isnan(s.global_sales) THEN NULL ELSE s.global_sales END) AS total_global_sales
FROM event_ingest e
LEFT JOIN title_links l ON l.symbol = e.ticker
  AND lower(regexp_replace(l.game, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(e.game, '^\s+|\s+$', '', 'g'))
LEFT JOIN title_sales s ON s.sale_rank = l.sale_rank
GROUP BY e.event_id, e.ticker, e.game
