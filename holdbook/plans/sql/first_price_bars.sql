-- The first stored bar of each ticker and date.
SELECT DISTINCT ON (ticker, price_date) * FROM price_bars WHERE price_date IS NOT NULL
ORDER BY bar_id
