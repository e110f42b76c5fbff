-- Each investor's industries by latest return.
-- Uses: grouped_returns
SELECT investor_id, sector, industry, panel_date, return_pct,
       row_number() OVER (PARTITION BY investor_id
                          ORDER BY return_pct DESC NULLS LAST, industry, sector)::INT AS ranking
FROM grouped_returns WHERE industry IS NOT NULL AND on_latest_day
