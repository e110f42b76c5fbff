-- The first stored benchmark bar of each ticker and date.
SELECT DISTINCT ON (ticker, price_date) *,
       if(isfinite(adjusted_dividends_price), adjusted_dividends_price, NULL) AS level
FROM benchmark_bars WHERE price_date IS NOT NULL
ORDER BY series_bar_id
