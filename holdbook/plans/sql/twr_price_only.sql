-- The return index without dividends.
-- Uses: account_indices
SELECT investor_id, panel_date, total_value_eur, balance, external_flow, twr_factor, twr_index
FROM account_indices WHERE account = 'ignored'
