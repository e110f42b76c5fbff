-- Gold trades in troy ounces and USD.
-- Uses: export_rows_validate, daily_fx_rates
SELECT export_id, row_seq, investor_id, transaction_date, 'GC.COMM' AS ticker_raw,
       CASE event_label WHEN 'purchase' THEN 'buy' WHEN 'sell' THEN 'sell' END AS transaction_type,
       'USD' AS transaction_currency, e.quantity / 31.1034768 AS quantity,
       price * 31.1034768 / market_exchange_rate AS transaction_price,
       1::DOUBLE AS transaction_exchange_rate,
       abs(fee) / market_exchange_rate AS transaction_fee_local, abs(fee) AS transaction_fee_eur,
       if(transaction_type IS NULL, 1, -1) * e.quantity / 31.1034768 * transaction_price
           - transaction_fee_local AS transaction_amount_local,
       total AS transaction_amount_eur
FROM export_rows_validate e
LEFT JOIN daily_fx_rates r ON r.currency = 'USD' AND r.rate_date = e.transaction_date
WHERE institution = 'vault' AND event_label <> 'storage_fee'
