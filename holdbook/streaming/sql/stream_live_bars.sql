-- The newest timely quote of each ticker and day.
-- Uses: live_quotes_read
SELECT DISTINCT ON (ticker, price_date)
       ticker, price_date, quote_id, quoted_at, opening_price, highest_price, lowest_price,
       closing_price, trading_volume, count(*) OVER (PARTITION BY ticker, price_date) AS quote_count
FROM live_quotes_read JOIN live_quotes USING (quote_id)
WHERE epoch_us(received_at) - epoch_us(quoted_at) BETWEEN 0 AND 86400e6
ORDER BY quoted_at DESC, quote_id DESC
