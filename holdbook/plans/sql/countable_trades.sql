-- The ledger's buys and sells that have a ticker and a date.
SELECT * REPLACE (
           if(isfinite(quantity), quantity, 0) AS quantity,
           if(isfinite(transaction_amount_eur), transaction_amount_eur, 0)
               AS transaction_amount_eur)
FROM trade_ledger
WHERE ticker IS NOT NULL AND transaction_date IS NOT NULL AND transaction_type IN ('buy', 'sell')
