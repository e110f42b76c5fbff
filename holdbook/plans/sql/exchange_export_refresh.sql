-- The bars of each ticker's newest exchange download.
-- Uses: feed_lines, exchange_file_versions
WITH days AS (
    SELECT DISTINCT ON (ticker, line_date) ticker, line_date, n FROM feed_lines
    WHERE file_id IN (SELECT file_id FROM exchange_file_versions WHERE is_newest)
      AND line_no > 2 AND line_date IS NOT NULL
    ORDER BY line_no DESC
)
SELECT ticker, line_date AS price_date,
       lag(n[4]) OVER (PARTITION BY ticker ORDER BY line_date) AS opening_price,
       n[2] AS highest_price, n[3] AS lowest_price, n[4] AS closing_price,
       n[4] AS closing_adjusted_price, n[4] AS adjusted_dividends_price, n[6] AS trading_volume,
       NOT EXISTS (SELECT 1 FROM price_bars b
                   WHERE b.ticker = days.ticker AND b.price_date = line_date) AS is_new
FROM days QUALIFY opening_price IS NOT NULL
