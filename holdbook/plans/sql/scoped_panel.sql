-- The holdings of every scope with their prices, rates and values.
-- Uses: scoped_holdings, daily_prices, daily_fx_rates
WITH quoted AS (
    SELECT h.*, closing_price, closing_adjusted_price, adjusted_dividends_price,
           if(transaction_currency = 'EUR', 1, r.market_exchange_rate) AS market_exchange_rate
    FROM scoped_holdings h
    LEFT JOIN daily_prices p ON p.ticker = h.ticker AND price_date = panel_date
    LEFT JOIN daily_fx_rates r ON currency = transaction_currency AND rate_date = panel_date
)
SELECT *, quantity_cum * closing_price * market_exchange_rate AS value_eur,
       coalesce(dividend * quantity_cum * market_exchange_rate, 0) AS dividend_eur
FROM quoted
