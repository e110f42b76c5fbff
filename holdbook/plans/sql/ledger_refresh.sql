-- The ledger after an insert-only merge.
-- Uses: trades_consolidate
SELECT * EXCLUDE (entry_id), false AS is_new FROM trade_ledger
UNION ALL BY NAME
SELECT *, true AS is_new FROM trades_consolidate f
WHERE NOT EXISTS (
    SELECT 1 FROM trade_ledger s
    WHERE s.investor_id = f.investor_id AND s.transaction_date = f.transaction_date
      AND s.ticker = f.ticker AND s.financial_institution = f.financial_institution
      AND s.transaction_type IS NOT DISTINCT FROM f.transaction_type)
