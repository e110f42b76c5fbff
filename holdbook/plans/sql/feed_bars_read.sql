-- The dated lines of end-of-day files.
-- Uses: feed_lines
SELECT file_id, line_no, ticker, line_date AS price_date, n[2] AS opening_price,
       n[3] AS highest_price, n[4] AS lowest_price, n[5] AS closing_price,
       n[6] AS closing_adjusted_price, n[6] AS adjusted_dividends_price, n[7] AS trading_volume,
       n[7] * n[5] AS turnover
FROM feed_lines
WHERE feed = 'eod' AND header = 'Date,Open,High,Low,Close,Adjusted_close,Volume'
  AND NOT is_last AND line_date IS NOT NULL
