-- The panel of the trades at the broker and the vault.
-- Uses: scoped_panel
SELECT investor_id, ticker, panel_date, transaction_currency, quantity_cum, trade_cash_eur,
       value_eur, dividend_eur
FROM scoped_panel WHERE scope = 'direct'
