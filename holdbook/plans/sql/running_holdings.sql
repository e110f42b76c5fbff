-- The share count on every day that a position is open or traded.
-- Uses: scoped_holdings
SELECT investor_id, ticker, panel_date, quantity_cum, transaction_currency
FROM scoped_holdings WHERE scope = 'all'
