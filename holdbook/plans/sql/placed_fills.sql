-- The fills of all sources that have a ticker and a date, with their stacking order.
-- Uses: broker_trades, bank_trades, fund_trades, bullion_trades, storage_fee_postings
-- Uses: lookup_values
WITH stacked AS (
    SELECT 1 AS source_no, 'broker' AS financial_institution, * FROM broker_trades
    UNION ALL BY NAME
    SELECT 2 AS source_no, 'bank' AS financial_institution, * FROM bank_trades
    UNION ALL BY NAME
    SELECT 3 AS source_no, 'fund_house' AS financial_institution, * FROM fund_trades
    UNION ALL BY NAME
    SELECT 4 AS source_no, 'vault' AS financial_institution, * FROM bullion_trades
    UNION ALL BY NAME
    SELECT 5 AS source_no, 'vault' AS financial_institution, * FROM storage_fee_postings
)
SELECT stacked.*, row_number() OVER (ORDER BY source_no, export_id, row_seq) AS place,
       coalesce(lookup_value, ticker_raw || CASE
           WHEN source_no > 2 THEN ''
           WHEN transaction_currency = 'EUR' THEN '.HE'
           WHEN transaction_currency = 'GBX' THEN '.LSE' ELSE '' END) AS ticker
FROM stacked LEFT JOIN lookup_values ON list_name = 'symbol_map' AND lookup_key = ticker_raw
WHERE ticker_raw IS NOT NULL AND transaction_date IS NOT NULL
