-- Returns per month, year and overall.
-- Uses: twr_reinvested
WITH days AS (
    SELECT *, unnest(['month', 'year', 'all']) AS period_kind,
           unnest([date_trunc('month', panel_date), date_trunc('year', panel_date), began])::DATE
               AS period_start
    FROM (SELECT *, min(panel_date) OVER (PARTITION BY investor_id) AS began FROM twr_reinvested)
), periods AS (
    SELECT investor_id, period_kind, period_start, min(panel_date) AS first_date,
           max(panel_date) AS last_date, arg_max(total_value_eur, panel_date) AS end_value_eur,
           if(count(twr_factor) = count(*), product(twr_factor), NULL) AS growth
    FROM days GROUP BY ALL
)
SELECT * EXCLUDE (growth), 100 * (growth - 1) AS return_pct,
       CASE WHEN last_date - first_date >= 250 AND growth >= 0
            THEN 100 * (pow(growth, 365.25 / (last_date - first_date + 1)) - 1) END
                AS annualized_pct
FROM periods
