-- Every position's share count at the year end.
-- Uses: countable_trades, running_holdings
SELECT investor_id, ticker, coalesce(quantity_cum, 0) AS quantity_cum, count(*) AS trade_count,
       min(transaction_date) AS first_trade_date, max(transaction_date) AS last_trade_date
FROM countable_trades
LEFT JOIN (FROM running_holdings WHERE panel_date = DATE '2024-12-31') USING (investor_id, ticker)
WHERE transaction_date <= DATE '2024-12-31' GROUP BY ALL
