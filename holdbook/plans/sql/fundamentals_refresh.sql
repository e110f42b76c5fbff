-- What is stored about each traded company.
-- Uses: ticker_universe, company_profiles, address_parts, address_geocode
-- Uses: current_financials, earnings_history, statement_history
WITH quarters AS (SELECT DISTINCT ticker, statement_name, period_date FROM statement_history)
SELECT p.ticker, company_name, country, lon, lat,
       (SELECT count(*) FROM current_financials WHERE ticker = p.ticker) AS figure_count,
       (SELECT count(*) FROM earnings_history WHERE ticker = p.ticker) AS earnings_periods,
       (SELECT count(*) FROM quarters WHERE ticker = p.ticker AND statement_name = 'Balance_Sheet')
           AS balance_periods,
       (SELECT count(*) FROM quarters
           WHERE ticker = p.ticker AND statement_name = 'Income_Statement')
           AS income_periods,
       (SELECT count(*) FROM quarters WHERE ticker = p.ticker AND statement_name = 'Cash_Flow')
           AS cash_flow_periods
FROM company_profiles p
JOIN address_parts USING (ticker) JOIN address_geocode USING (ticker)
JOIN ticker_universe USING (ticker)
WHERE route = 'market'
