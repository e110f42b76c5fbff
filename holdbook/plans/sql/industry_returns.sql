-- Daily returns by industry within sector.
-- Uses: grouped_returns
SELECT investor_id, sector, industry, panel_date, positions, return_pct
FROM grouped_returns WHERE industry IS NOT NULL
