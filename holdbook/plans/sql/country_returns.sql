-- Daily returns by country.
-- Uses: grouped_returns
SELECT investor_id, country, panel_date, positions, return_pct
FROM grouped_returns WHERE country IS NOT NULL
