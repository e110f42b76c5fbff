-- Fund orders.
-- Uses: export_rows_validate
SELECT export_id, row_seq, investor_id, transaction_date, symbol AS ticker_raw,
       CASE sign(total) WHEN -1 THEN 'buy' WHEN 1 THEN 'sell' END AS transaction_type,
       'EUR' AS transaction_currency, quantity,
       abs(total) / nullif(quantity, 0) AS transaction_price, 1::DOUBLE
           AS transaction_exchange_rate,
       NULL::DOUBLE AS transaction_fee_local, NULL::DOUBLE AS transaction_fee_eur,
       total AS transaction_amount_local, total AS transaction_amount_eur
FROM export_rows_validate WHERE institution = 'fund_house'
