-- The stored benchmark bars after a refresh.
-- Uses: feed_bars_read
WITH series AS (
    SELECT DISTINCT ON (lookup_key)
           lookup_key AS ticker, list_name AS series_kind, lookup_value AS series_name
    FROM ticker_lookups WHERE list_name IN ('index', 'commodity') ORDER BY lookup_id
), fresh AS (
    SELECT DISTINCT ON (ticker, price_date) * FROM feed_bars_read JOIN series USING (ticker)
    WHERE adjusted_dividends_price > 0 ORDER BY file_id DESC, line_no DESC
)
SELECT * EXCLUDE (series_bar_id), trading_volume * closing_price AS turnover, false AS is_new
FROM benchmark_bars
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, line_no) REPLACE (closing_price AS closing_adjusted_price), true
    AS is_new
FROM fresh ANTI JOIN benchmark_bars USING (ticker, price_date)
