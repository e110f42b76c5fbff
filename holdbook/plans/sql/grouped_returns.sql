-- Value-weighted returns by country, by sector and by industry within sector.
-- Uses: labelled_returns
WITH sums AS (
    SELECT investor_id, country, sector, industry, panel_date, on_latest_day,
           count(total_return_eur * value_eur) AS positions,
           sum(total_return_eur * value_eur) AS weighted,
           sum(value_eur) FILTER (total_return_eur IS NOT NULL) AS weights
    FROM labelled_returns
    GROUP BY investor_id, panel_date, on_latest_day,
             GROUPING SETS ((country), (sector), (sector, industry))
)
SELECT *, CASE WHEN abs(weights) > 1e-6
               THEN round_even(round(100 * weighted / weights * 1e6) / 1e4, 0) / 100 END
                   AS return_pct
FROM sums
