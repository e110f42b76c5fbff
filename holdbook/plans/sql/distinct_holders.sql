-- The investors who were long in each security, per month, year and ever.
-- Uses: running_holdings
WITH days AS (
    SELECT *, date_trunc('month', panel_date) AS month, date_trunc('year', panel_date) AS year
    FROM running_holdings WHERE quantity_cum > 0
)
SELECT ticker,
       CASE WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year' ELSE 'all' END
           AS period_kind,
       coalesce(month, year, min(panel_date))::DATE AS period_start,
       count(*) AS position_days, count(DISTINCT investor_id) AS holders
FROM days GROUP BY GROUPING SETS ((ticker, month), (ticker, year), (ticker))
