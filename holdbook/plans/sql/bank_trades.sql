-- The bank's buys and sells.
-- Uses: export_rows_validate
WITH sided AS (
    SELECT *, CASE upper(event_label) WHEN 'OSTO' THEN 'buy' WHEN 'MYYNTI' THEN 'sell' END AS side,
           CASE side WHEN 'sell' THEN -quantity ELSE quantity END AS shares
    FROM export_rows_validate WHERE institution = 'bank'
)
SELECT export_id, row_seq, investor_id, transaction_date, symbol AS ticker_raw,
       side AS transaction_type, currency AS transaction_currency, shares AS quantity,
       price AS transaction_price, rate AS transaction_exchange_rate,
       coalesce(fee, 0) / nullif(rate, 0) AS transaction_fee_local,
       coalesce(fee, 0) AS transaction_fee_eur,
       -(shares * price + transaction_fee_local) AS transaction_amount_local,
       transaction_amount_local * rate AS transaction_amount_eur
FROM sided WHERE side IS NOT NULL
