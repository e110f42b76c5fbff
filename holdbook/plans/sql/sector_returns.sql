-- Daily returns by sector.
-- Uses: grouped_returns
SELECT investor_id, sector, panel_date, positions, return_pct
FROM grouped_returns WHERE sector IS NOT NULL AND industry IS NULL
