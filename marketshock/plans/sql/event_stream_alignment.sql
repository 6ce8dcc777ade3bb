-- uses: aligned_events
SELECT event_id, event_date, trading_date, ticker, adj_close, "return", market_return
FROM aligned_events
