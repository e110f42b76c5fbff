-- Each security's percentage points of each year's return, and the rest under a null ticker.
-- Uses: position_panel, twr_reinvested, twr_period_returns
WITH years AS (
    SELECT investor_id, year(period_start)::INT AS calendar_year, return_pct
    FROM twr_period_returns WHERE period_kind = 'year' AND return_pct IS NOT NULL
), days AS (
    SELECT investor_id, panel_date, year(panel_date)::INT AS calendar_year,
           coalesce(lag(total_value_eur + balance) OVER (
               PARTITION BY investor_id ORDER BY panel_date), abs(external_flow)) AS capital,
           coalesce(product(twr_factor) OVER (
               PARTITION BY investor_id, year(panel_date) ORDER BY panel_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS growth
    FROM twr_reinvested
), gains AS (
    SELECT p.investor_id, p.ticker, p.panel_date,
           coalesce(p.value_eur, 0) - coalesce(eve.value_eur, 0) + p.trade_cash_eur
               + p.dividend_eur AS gain
    FROM position_panel p LEFT JOIN position_panel eve
      ON eve.investor_id = p.investor_id AND eve.ticker = p.ticker
     AND eve.panel_date = p.panel_date - 1
), securities AS (
    SELECT investor_id, calendar_year, ticker, return_pct,
           sum(100 * growth * gain / capital) AS contribution_pct
    FROM gains JOIN days USING (investor_id, panel_date)
    JOIN years USING (investor_id, calendar_year) GROUP BY ALL
)
SELECT * EXCLUDE (return_pct) FROM securities
UNION ALL
SELECT investor_id, calendar_year, NULL, return_pct - sum(contribution_pct)
FROM securities GROUP BY investor_id, calendar_year, return_pct
