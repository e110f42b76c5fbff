-- The stored prices after a refresh.
-- Uses: first_price_bars, fresh_price_bars, ticker_universe
SELECT s.* EXCLUDE (bar_id) REPLACE (
           coalesce(f.closing_adjusted_price, s.closing_adjusted_price) AS closing_adjusted_price,
           coalesce(f.adjusted_dividends_price, s.adjusted_dividends_price)
               AS adjusted_dividends_price),
       'kept' AS outcome
FROM first_price_bars s
LEFT JOIN fresh_price_bars f ON f.ticker = s.ticker AND f.price_date = s.price_date
WHERE NOT s.provisional OR f.ticker IS NULL
UNION ALL BY NAME
SELECT * EXCLUDE (turnover, bar_source), 'replaced' AS outcome
FROM fresh_price_bars SEMI JOIN (FROM first_price_bars WHERE provisional) USING (ticker, price_date)
UNION ALL BY NAME
SELECT * EXCLUDE (turnover, bar_source), 'added' AS outcome
FROM fresh_price_bars f ANTI JOIN first_price_bars USING (ticker, price_date)
WHERE price_date >= coalesce(
    (SELECT max(price_date) + 1 FROM first_price_bars s
     WHERE s.ticker = f.ticker AND NOT s.provisional),
    (SELECT first_trade_date FROM ticker_universe u WHERE u.ticker = f.ticker))
