-- Every holding's daily returns with its value and labels.
-- Uses: security_returns, position_panel, security_classes
SELECT *, panel_date = max(panel_date) OVER (PARTITION BY investor_id) AS on_latest_day,
       panel_date = max(panel_date) OVER (PARTITION BY investor_id, ticker) AS on_last_day
FROM security_returns
JOIN position_panel USING (investor_id, ticker, panel_date)
JOIN security_classes USING (ticker)
