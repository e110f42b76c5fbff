-- Each position's share of its investor's value.
-- Uses: position_panel
SELECT investor_id, ticker, panel_date, value_eur,
       coalesce(sum(value_eur) OVER (PARTITION BY investor_id, panel_date), 0) AS total_value_eur,
       if(abs(total_value_eur) > 1e-6, value_eur / total_value_eur, NULL) AS weight
FROM position_panel
