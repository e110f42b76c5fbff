-- The ledger after re-exported days have replaced stored ones.
-- Uses: trades_consolidate
SELECT * EXCLUDE (entry_id), 'kept' AS outcome
FROM trade_ledger ANTI JOIN trades_consolidate USING (investor_id, transaction_date, ticker)
UNION ALL BY NAME
SELECT *, 'replaced' AS outcome
FROM trades_consolidate SEMI JOIN trade_ledger USING (investor_id, transaction_date, ticker)
UNION ALL BY NAME
SELECT *, 'added' AS outcome
FROM trades_consolidate ANTI JOIN trade_ledger USING (investor_id, transaction_date, ticker)
