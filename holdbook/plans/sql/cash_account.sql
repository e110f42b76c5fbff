-- Each investor's cash.
-- Uses: account_indices
SELECT investor_id, panel_date, account_flow, balance, external_flow
FROM account_indices WHERE account = 'reinvested'
