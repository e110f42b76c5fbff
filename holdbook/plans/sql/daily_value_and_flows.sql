-- Each investor's daily value and flows.
-- Uses: position_panel
SELECT *, sum(trade_flow) OVER history AS trade_flow_cum,
       sum(dividend_flow) OVER history AS dividend_cum
FROM (SELECT investor_id, panel_date, coalesce(sum(value_eur), 0) AS total_value_eur,
             sum(trade_cash_eur) AS trade_flow, sum(dividend_eur) AS dividend_flow
      FROM position_panel GROUP BY ALL)
WINDOW history AS (PARTITION BY investor_id ORDER BY panel_date)
