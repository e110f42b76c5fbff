-- The labels of every traded security.
-- Uses: ticker_universe, company_profiles, address_parts
WITH kinds AS (
    SELECT ticker,
           CASE WHEN route = 'fund' THEN 'Rahastot'
                WHEN ticker IN (SELECT lookup_key FROM ticker_lookups WHERE list_name = 'etf')
                THEN 'ETF' END AS kind
    FROM ticker_universe
)
SELECT ticker, coalesce(company_name, ticker) AS display_name,
       coalesce(kind, sector_gic, sector, 'Muut') AS sector,
       coalesce(kind, industry_gic, industry, 'Muut') AS industry,
       coalesce(kind, country, 'Muut') AS country
FROM kinds LEFT JOIN company_profiles USING (ticker) LEFT JOIN address_parts USING (ticker)
