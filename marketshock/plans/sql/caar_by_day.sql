-- uses: labeled_events, abnormal_return_panel
-- Mean AR per calendar-day offset -5..5 around each event's trading day, and its running sum.
WITH e AS (
  SELECT ticker, trading_date, unnest(range(-5, 6)) AS day_offset
  FROM labeled_events WHERE trading_date IS NOT NULL
), a AS (
  SELECT e.day_offset, p."AR" AS ar
  FROM e LEFT JOIN abnormal_return_panel p
    ON p.ticker = e.ticker AND p.date = e.trading_date + CAST(e.day_offset AS INTEGER)
), g AS (
  SELECT day_offset, count(ar) AS n_events, avg(ar) AS aar FROM a GROUP BY day_offset
)
SELECT CAST(day_offset AS INTEGER) AS day_offset, n_events, aar,
       sum(coalesce(aar, 0)) OVER (ORDER BY day_offset) AS caar
FROM g
