-- Each investor's choices for every filter.
-- Uses: scoped_holdings, security_classes
WITH labelled AS MATERIALIZED (
    SELECT investor_id, financial_institution AS institution, transaction_currency AS currency,
           country, sector, industry, display_name AS security,
           min(panel_date) AS first_day, max(panel_date) AS last_day
    FROM scoped_holdings JOIN security_classes USING (ticker) WHERE scope = 'all' GROUP BY ALL
), offered AS (
    UNPIVOT labelled ON institution, currency, country, sector, industry, security
    INTO NAME facet VALUE facet_value
)
SELECT investor_id, facet, facet_value,
       row_number() OVER (PARTITION BY investor_id, facet ORDER BY facet_value)::INT
           AS sort_position,
       min(first_day) AS first_date, max(last_day) AS last_date
FROM offered GROUP BY 1, 2, 3
