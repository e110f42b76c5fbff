-- Each position's yearly result.
-- Uses: position_panel
WITH years AS (
    SELECT investor_id, ticker, year(panel_date)::INT AS calendar_year,
           coalesce(abs(sum(trade_cash_eur) FILTER (transaction_type = 'buy')), 0) AS purchases_eur,
           coalesce(abs(sum(trade_cash_eur) FILTER (transaction_type = 'sell')), 0) AS sales_eur,
           sum(dividend_eur) AS dividends_eur, sum(trade_cash_eur) AS net_cash
    FROM position_panel GROUP BY ALL
), ends AS (
    SELECT investor_id, ticker, year(panel_date) AS ended, value_eur FROM position_panel
    WHERE strftime(panel_date, '%m-%d') = '12-31' AND quantity_cum <> 0
)
SELECT y.* EXCLUDE (net_cash), if(o.ended IS NULL, 0, o.value_eur) AS opening_value_eur,
       if(c.ended IS NULL, 0, c.value_eur) AS closing_value_eur,
       closing_value_eur - opening_value_eur + net_cash + dividends_eur AS result_eur
FROM years y
LEFT JOIN ends o
    ON o.investor_id = y.investor_id AND o.ticker = y.ticker AND o.ended = calendar_year - 1
LEFT JOIN ends c
    ON c.investor_id = y.investor_id AND c.ticker = y.ticker AND c.ended = calendar_year
