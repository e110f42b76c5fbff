-- The broker's buys and sells.
-- Uses: export_rows_validate
WITH sided AS (
    SELECT *, CASE WHEN event_label IN ('MYYNTI', 'PER LUNASTUS OTTO', 'DESIM KIRJAUS OTTO')
                   THEN 'sell'
                   WHEN event_label = 'OSTO' OR (event_label = 'YHTIÖIT. IRR JÄTTÖ' AND total > 0)
                   THEN 'buy' END AS side,
           CASE side WHEN 'sell' THEN -quantity ELSE quantity END AS shares
    FROM export_rows_validate WHERE institution = 'broker'
)
SELECT export_id, row_seq, investor_id, transaction_date, symbol AS ticker_raw,
       side AS transaction_type, currency AS transaction_currency, shares AS quantity,
       price AS transaction_price, rate AS transaction_exchange_rate,
       fee AS transaction_fee_local, fee * rate AS transaction_fee_eur,
       -(shares * price + fee) AS transaction_amount_local,
       transaction_amount_local * rate AS transaction_amount_eur
FROM sided WHERE side IS NOT NULL
