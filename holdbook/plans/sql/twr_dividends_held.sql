-- The return index with dividends kept aside.
-- Uses: account_indices
SELECT investor_id, panel_date, total_value_eur, balance, external_flow, twr_factor, twr_index,
       dividend_cum
FROM account_indices WHERE account = 'held'
