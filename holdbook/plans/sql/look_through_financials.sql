-- Each investor's share of their companies' line items.
-- Uses: position_panel, current_financials, statement_history, daily_fx_rates
WITH today AS (
    SELECT currency AS currency_symbol, market_exchange_rate AS rate
    FROM daily_fx_rates WHERE rate_date = DATE '2024-12-31'
), rates AS (
    FROM today UNION ALL SELECT 'EUR', 1
    UNION ALL SELECT 'GBP', 100 * rate FROM today WHERE currency_symbol = 'GBX'
), recent AS (
    SELECT *, if(statement_name = 'Balance_Sheet', 1, 4) AS needed
    FROM statement_history WHERE period_date <= DATE '2024-12-31'
    QUALIFY dense_rank() OVER (PARTITION BY ticker, statement_name ORDER BY period_date DESC)
        <= needed
), figures AS (
    SELECT ticker, statement_name, item_name, sum(item_value * rate) AS figure
    FROM recent JOIN rates USING (currency_symbol) GROUP BY ALL
    HAVING count(item_value) = min(needed) AND max(period_date) - min(period_date) <= 300
)
SELECT investor_id, statement_name, item_name, count(*) AS positions,
       sum(quantity_cum / figure_value * figure) AS owned_eur,
       sum(value_eur) AS covered_value_eur,
       if(owned_eur > 0.001, covered_value_eur / owned_eur, NULL) AS price_multiple
FROM position_panel JOIN current_financials USING (ticker) JOIN figures USING (ticker)
WHERE panel_date = DATE '2024-12-31' AND quantity_cum <> 0 AND value_eur IS NOT NULL
  AND figure_name = 'SharesOutstanding' AND figure_value > 0
GROUP BY investor_id, statement_name, item_name
