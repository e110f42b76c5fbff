-- The return index at each institution.
-- Uses: account_indices
SELECT substring(account, 6) AS financial_institution, investor_id, panel_date, total_value_eur,
       balance, external_flow, twr_factor, twr_index
FROM account_indices WHERE account LIKE 'only %'
