-- Each investor's index beside two market indices.
-- Uses: twr_reinvested, first_benchmark_bars
SELECT investor_id, 'own' AS series_code, panel_date AS series_date, NULL AS series_name,
       twr_index AS index_level
FROM twr_reinvested
UNION ALL
SELECT investor_id, ticker, price_date, series_name,
       100 * level / nullif(
           first_value(level) OVER (PARTITION BY investor_id, ticker ORDER BY price_date), 0)
FROM (SELECT investor_id, min(panel_date) AS began, max(panel_date) AS ended
      FROM twr_reinvested GROUP BY ALL)
JOIN first_benchmark_bars ON price_date BETWEEN began AND ended
WHERE ticker IN ('ATL400.INDX', 'KJO20.INDX')
