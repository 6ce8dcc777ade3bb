-- uses: quote_upsert
WITH a AS (SELECT trade_date AS date, "GIX" AS x FROM index_closes WHERE "GIX" IS NOT NULL),
b AS (SELECT trade_date AS date, close AS y FROM quote_upsert
      WHERE symbol = '^GIX' AND close IS NOT NULL),
j AS (SELECT a.x, b.y FROM a FULL OUTER JOIN b ON a.date = b.date)
SELECT count_if(x IS NOT NULL AND y IS NOT NULL) AS n_both,
       count_if(x IS NOT NULL AND y IS NOT NULL AND abs(x - y) > 1e-6 * abs(y)) AS n_mismatch,
       count_if(x IS NOT NULL AND y IS NULL) AS n_only_index_table,
       count_if(x IS NULL AND y IS NOT NULL) AS n_only_quotes
FROM j
