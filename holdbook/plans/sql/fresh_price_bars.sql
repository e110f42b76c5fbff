-- One fresh bar per traded ticker and day.
-- Uses: ticker_universe, feed_bars_read, live_quotes_read, fund_navs_read, exchange_export_refresh
WITH offered AS (
    SELECT 'market' AS route, 'eod' AS bar_source, * FROM feed_bars_read
    UNION ALL BY NAME
    SELECT 'market' AS route, 'live' AS bar_source, *
    FROM live_quotes_read ANTI JOIN feed_bars_read USING (ticker, price_date)
    UNION ALL BY NAME
    SELECT 'fund' AS route, 'nav' AS bar_source, * FROM fund_navs_read
    UNION ALL BY NAME
    SELECT 'exchange' AS route, 'exchange' AS bar_source, * FROM exchange_export_refresh
    UNION ALL BY NAME
    SELECT 'bullion' AS route, 'commodity' AS bar_source,
           * REPLACE (closing_price AS closing_adjusted_price)
    FROM feed_bars_read WHERE adjusted_dividends_price > 0
)
SELECT DISTINCT ON (ticker, price_date)
       ticker, price_date, opening_price, highest_price, lowest_price, closing_price,
       closing_adjusted_price, adjusted_dividends_price, trading_volume, turnover, bar_source,
       bar_source = 'live' AS provisional
FROM offered SEMI JOIN ticker_universe USING (ticker, route)
ORDER BY file_id DESC, line_no DESC, quoted_at DESC, quote_id DESC
