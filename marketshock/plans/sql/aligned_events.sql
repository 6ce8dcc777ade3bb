-- uses: event_ingest, return_panel
SELECT e.event_id, e.event_date, r.date AS trading_date, e.ticker, e.publisher, e.studio,
       e.is_flagship_studio, e.game, e.franchise, e.event_type, e.sentiment,
       e.impact_expectation_manual, r.adj_close, r."return", r.market_return
FROM event_ingest e ASOF LEFT JOIN return_panel r
  ON e.ticker = r.ticker AND e.event_date >= r.date
