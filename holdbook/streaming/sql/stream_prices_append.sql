-- The bars that extend stored series, with the files taken one by one.
-- Uses: feed_bars_read, ticker_universe
WITH RECURSIVE files AS (
    SELECT ticker, file_id, max(price_date) AS reaches,
           row_number() OVER (PARTITION BY ticker ORDER BY file_id) AS turn
    FROM feed_bars_read GROUP BY ticker, file_id
), doors AS (
    SELECT ticker, 1::BIGINT AS turn,
           coalesce((SELECT max(price_date) + 1 FROM price_bars b
                     WHERE b.ticker = u.ticker AND NOT provisional), first_trade_date) AS open_from
    FROM ticker_universe u WHERE route = 'market'
    UNION ALL
    SELECT ticker, turn + 1, if(reaches >= open_from, reaches + 1, open_from)
    FROM doors JOIN files USING (ticker, turn)
)
SELECT DISTINCT ON (ticker, price_date)
       ticker, price_date, file_id, opening_price, highest_price, lowest_price, closing_price,
       closing_adjusted_price, adjusted_dividends_price, trading_volume
FROM doors JOIN files USING (ticker, turn) JOIN feed_bars_read USING (ticker, file_id)
WHERE price_date >= open_from ORDER BY line_no DESC
