-- The dated lines of fund price files.
-- Uses: feed_lines
SELECT file_id, line_no, regexp_replace(file_name, '_exc\.csv$', '') AS ticker,
       line_date AS price_date, n[2] AS closing_price, n[2] AS closing_adjusted_price,
       n[2] AS adjusted_dividends_price
FROM feed_lines WHERE feed = 'nav' AND ends_with(file_name, '_exc.csv') AND line_date IS NOT NULL
