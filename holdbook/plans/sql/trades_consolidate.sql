-- One ledger row per investor, day and ticker.
-- Uses: placed_fills
SELECT investor_id, transaction_date, ticker,
       last(financial_institution ORDER BY place) AS financial_institution,
       last(transaction_type ORDER BY place) AS transaction_type,
       last(transaction_currency ORDER BY place) AS transaction_currency,
       sum(quantity) AS quantity,
       CASE WHEN abs(sum(quantity) FILTER (transaction_price IS NOT NULL)) > 1e-9
            THEN sum(quantity * transaction_price)
                 / sum(quantity) FILTER (transaction_price IS NOT NULL) END AS transaction_price,
       last(transaction_exchange_rate ORDER BY place) AS transaction_exchange_rate,
       sum(COLUMNS('transaction_(fee|amount)_.*'))
FROM placed_fills GROUP BY 1, 2, 3
