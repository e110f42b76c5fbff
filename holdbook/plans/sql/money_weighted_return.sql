-- The yearly rate that grows each investor's deposits into their wealth, found by halving.
-- Uses: twr_reinvested
WITH RECURSIVE investors AS MATERIALIZED (
    SELECT investor_id, max(panel_date) AS last_date,
           coalesce(-sum(external_flow) FILTER (external_flow < -0.001), 0) AS deposits_eur,
           arg_max(balance + total_value_eur, panel_date) AS final_wealth_eur
    FROM twr_reinvested GROUP BY investor_id
), deposits AS MATERIALIZED (
    SELECT investor_id, -external_flow AS amount, (last_date - panel_date) / 365.25 AS years,
           final_wealth_eur AS wealth
    FROM twr_reinvested JOIN investors USING (investor_id) WHERE external_flow < -0.001
), ranges AS (
    SELECT investor_id, -0.99::DOUBLE AS low, 100::DOUBLE AS high
    FROM deposits GROUP BY investor_id, wealth
    HAVING max(years) > 0
       AND wealth BETWEEN sum(amount * pow(0.01, years)) AND sum(amount * pow(101, years))
    UNION ALL
    SELECT investor_id, if(too_low, middle, low), if(too_low, high, middle)
    FROM (SELECT investor_id, low, high, (low + high) / 2 AS middle,
                 sum(amount * pow(1 + (low + high) / 2, years)) <= wealth AS too_low
          FROM ranges JOIN deposits USING (investor_id)
          WHERE high - low > 1e-10 GROUP BY investor_id, low, high, wealth)
)
SELECT *, (SELECT max(low) FROM ranges r WHERE r.investor_id = i.investor_id) AS annual_rate
FROM investors i
