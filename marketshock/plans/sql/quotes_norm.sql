-- uses:
-- Vendor quotes with the ticker trimmed, upper-cased and alias-resolved.
SELECT q.*,
       coalesce(a.alias_of, upper(regexp_replace(q.symbol, '^\s+|\s+$', '', 'g'))) AS ticker,
       CASE WHEN isnan(q.adj_close) THEN NULL ELSE q.adj_close END AS adj_close_clean
FROM quotes q
LEFT JOIN (SELECT DISTINCT symbol, alias_of FROM listings WHERE alias_of IS NOT NULL) a
  ON upper(regexp_replace(q.symbol, '^\s+|\s+$', '', 'g')) = a.symbol
