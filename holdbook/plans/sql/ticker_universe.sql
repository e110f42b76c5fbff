-- Every traded ticker with its route.
SELECT ticker,
       CASE WHEN bool_or(financial_institution = 'fund_house') THEN 'fund'
            WHEN ticker = 'GC.COMM' THEN 'bullion'
            WHEN ticker IN (SELECT lookup_key FROM ticker_lookups
                WHERE list_name = 'exchange_export')
            THEN 'exchange' ELSE 'market' END AS route,
       min(transaction_date) AS first_trade_date, max(transaction_date) AS last_trade_date
FROM trade_ledger WHERE ticker IS NOT NULL GROUP BY ticker
