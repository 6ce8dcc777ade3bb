-- uses:
WITH p AS (
  SELECT regexp_extract(release_date, '^(\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2})$', 1) AS d,
         regexp_extract(release_date, '^(\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2})$', 2) AS m,
         regexp_extract(release_date, '^(\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2})$', 3) AS y,
         regexp_matches(release_date, '^(\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2})$') AS ok
  FROM release_stats
), v AS (
  SELECT CASE WHEN ok THEN year(try_cast(format('{:04d}-{:02d}-{:02d}',
            CASE WHEN CAST(y AS INT) < 69 THEN 2000 + CAST(y AS INT) ELSE 1900 + CAST(y AS INT) END,
            list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], m),
            CAST(d AS INT)) AS DATE)) END AS yr
  FROM p
)
SELECT CAST(min(yr) AS INTEGER) AS min_year, CAST(max(yr) AS INTEGER) AS max_year,
       count(yr) AS n_parsed, count_if(yr IS NULL) AS n_unparsed,
       count_if(yr >= 2013) AS n_at_or_after_cutoff
FROM v
