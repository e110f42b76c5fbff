-- Volatility, worst day and deepest fall.
-- Uses: twr_reinvested
WITH figures AS (
    SELECT investor_id, count(*) AS days,
           100 * stddev_samp(twr_factor) * sqrt(365.25) AS volatility_pct,
           100 * (min(twr_factor) - 1) AS worst_day_pct,
           max(100 * (1 - twr_index / greatest(peak, 100))) AS max_drawdown_pct
    FROM (SELECT *, max(twr_index) OVER (PARTITION BY investor_id ORDER BY panel_date) AS peak
          FROM twr_reinvested WHERE twr_index IS NOT NULL)
    GROUP BY investor_id
)
SELECT investor_id, coalesce(days, 0) AS day_count, volatility_pct, worst_day_pct, max_drawdown_pct
FROM (SELECT DISTINCT investor_id FROM twr_reinvested) LEFT JOIN figures USING (investor_id)
