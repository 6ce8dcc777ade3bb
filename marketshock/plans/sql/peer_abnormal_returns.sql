-- uses: aligned_events, return_panel
WITH pairs AS (
  SELECT a.ticker, b.ticker AS peer, corr(a."return", b."return") AS correlation
  FROM return_panel a JOIN return_panel b ON a.date = b.date AND a.ticker <> b.ticker
  WHERE b.ticker <> '^GIX' AND a."return" IS NOT NULL AND b."return" IS NOT NULL
  GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 250 AND min(a."return") < max(a."return") AND min(b."return") < max(b."return")
), peers AS (
  SELECT ticker, peer FROM pairs
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) <= 5
), moved AS (
  SELECT p.ticker, r.date, count(*) AS n_peers, avg(r."return") AS peer_return
  FROM peers p JOIN return_panel r ON r.ticker = p.peer WHERE r."return" IS NOT NULL GROUP BY p.ticker, r.date
)
SELECT e.event_id, e.ticker, e.trading_date, coalesce(m.n_peers, 0) AS n_peers, m.peer_return,
       e."return" - m.peer_return AS peer_ar
FROM aligned_events e LEFT JOIN moved m ON m.ticker = e.ticker AND m.date = e.trading_date
WHERE e.trading_date IS NOT NULL
