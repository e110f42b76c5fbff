-- Unbroken runs of days held.
-- Uses: position_panel
WITH marked AS (
    SELECT *, panel_date - row_number() OVER history::INT AS run,
           count(*) FILTER (quantity_cum = 0) OVER history - (quantity_cum = 0)::INT AS closings
    FROM position_panel WINDOW history AS (PARTITION BY investor_id, ticker ORDER BY panel_date)
), periods AS (
    SELECT investor_id, ticker, min(panel_date) AS start_date, max(panel_date) AS end_date,
           count(*)::INT AS days_held, arg_max(quantity_cum, panel_date) <> 0 AS is_open,
           sum(trade_cash_eur) AS trade_cash_eur, sum(dividend_eur) AS dividend_eur,
           if(is_open, arg_max_null(value_eur, panel_date), 0) AS end_value_eur
    FROM marked GROUP BY investor_id, ticker, run, closings
)
SELECT *, trade_cash_eur + dividend_eur + end_value_eur AS profit_eur FROM periods
