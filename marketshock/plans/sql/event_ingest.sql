-- uses: event_records
WITH d AS (
  SELECT *, regexp_replace(event_date, '^\s+|\s+$', '', 'g') AS dt FROM event_records
), p AS (
  SELECT *,
    CASE
      WHEN regexp_matches(dt, '^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$') THEN
        try_cast(format('{:04d}-{:02d}-{:02d}',
          CASE WHEN length(regexp_extract(dt, '^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$', 3)) = 4
               THEN CAST(regexp_extract(dt, '^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$', 3) AS INT)
               WHEN CAST(regexp_extract(dt, '^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$', 3) AS INT) < 69
               THEN 2000 + CAST(regexp_extract(dt, '^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$', 3) AS INT)
               ELSE 1900 + CAST(regexp_extract(dt, '^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$', 3) AS INT) END,
          CAST(regexp_extract(dt, '^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$', 2) AS INT),
          CAST(regexp_extract(dt, '^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$', 1) AS INT)) AS DATE)
      WHEN regexp_matches(dt, '^(\d{4})-(\d{2})-(\d{2})$') THEN try_cast(dt AS DATE)
    END AS parsed_date
  FROM d
), pub AS (
  SELECT publisher, min(symbol) AS sym FROM listings
  WHERE kind = 'stock' AND publisher IS NOT NULL GROUP BY publisher
), t AS (
  SELECT p.*, coalesce(pub.sym, upper(p.ticker)) AS t1
  FROM p LEFT JOIN pub ON p.publisher = pub.publisher
)
SELECT t.event_id, t.parsed_date AS event_date, t.publisher,
       coalesce(a.alias_of, t.t1) AS ticker,
       t.studio, t.is_flagship_studio, t.game, t.franchise, t.event_type, t.sentiment,
       t.impact_expectation_manual, t.source_url, t.notes, t.recorded_at
FROM t LEFT JOIN (SELECT DISTINCT symbol, alias_of FROM listings WHERE alias_of IS NOT NULL) a
  ON t.t1 = a.symbol
