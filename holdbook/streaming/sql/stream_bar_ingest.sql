-- Every bar as it was first delivered.
-- Uses: feed_bars_read
SELECT DISTINCT ON (ticker, price_date) ticker, price_date, * EXCLUDE (ticker, price_date, line_no)
FROM feed_bars_read ORDER BY file_id, line_no DESC
