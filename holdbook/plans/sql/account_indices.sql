-- Cash and the return index of every account: the three treatments of dividends, every
-- institution alone, the selection and the last three months. Cash is followed flow by flow.
-- Uses: scoped_panel, position_panel, position_selection, daily_value_and_flows
WITH RECURSIVE parts AS (
    SELECT scope AS account, * FROM scoped_panel WHERE scope LIKE 'only %'
    UNION ALL BY NAME
    SELECT 'selection' AS account, * FROM position_selection
    UNION ALL BY NAME
    SELECT 'recent' AS account, * FROM position_panel WHERE panel_date >= DATE '2024-09-30'
), daily AS MATERIALIZED (
    SELECT account, investor_id, panel_date, coalesce(sum(value_eur), 0) AS total_value_eur,
           sum(trade_cash_eur) AS trade_flow, trade_flow + sum(dividend_eur) AS account_flow,
           0::DOUBLE AS dividend_cum
    FROM parts GROUP BY 1, 2, 3
    UNION ALL
    SELECT unnest(['reinvested', 'ignored', 'held']), investor_id, panel_date, total_value_eur,
           trade_flow, trade_flow + unnest([dividend_flow, 0, 0]), unnest([0, 0, dividend_cum])
    FROM daily_value_and_flows
), flows AS MATERIALIZED (
    SELECT account, investor_id, panel_date, account_flow,
           panel_date = min(panel_date) OVER (PARTITION BY account, investor_id) AS is_first,
           row_number() OVER (ORDER BY account, investor_id, panel_date) AS step
    FROM daily WHERE account_flow <> 0
), cash AS (
    SELECT step, greatest(0, account_flow) AS cash FROM flows WHERE is_first
    UNION ALL
    SELECT f.step, greatest(0, c.cash + account_flow)
    FROM cash c JOIN flows f ON f.step = c.step + 1 AND NOT is_first
), balances AS (
    SELECT daily.*, coalesce(cash, 0) AS balance
    FROM daily
    ASOF LEFT JOIN (SELECT account, investor_id, panel_date, cash FROM flows JOIN cash USING (step))
        USING (account, investor_id, panel_date)
), factors AS (
    SELECT balances.*, least(0, lag(balance, 1, 0) OVER history + trade_flow) AS external_flow,
           lag(total_value_eur + balance + dividend_cum) OVER history AS capital_before,
           coalesce(capital_before, if(panel_date = began, -external_flow, total_value_eur))
               AS base,
           if(capital_before IS NULL, total_value_eur,
              total_value_eur + external_flow + balance + dividend_cum)
               / if(abs(base) > 1e-6, base, NULL) AS twr_factor
    FROM balances
    JOIN (SELECT investor_id, min(panel_date) AS began FROM daily GROUP BY ALL) USING (investor_id)
    WINDOW history AS (PARTITION BY account, investor_id ORDER BY panel_date)
)
SELECT *, if(bool_or(twr_factor IS NULL) OVER history, NULL, 100 * product(twr_factor) OVER history)
           AS twr_index
FROM factors WINDOW history AS (PARTITION BY account, investor_id ORDER BY panel_date)
