-- The nodes of both treemaps on each investor's latest day.
-- Uses: labelled_returns
WITH nodes AS (
    SELECT investor_id, country, sector, industry, ticker,
           CASE WHEN ticker IS NOT NULL THEN 'security' WHEN industry IS NOT NULL THEN 'industry'
                WHEN sector IS NOT NULL THEN 'sector' WHEN country IS NOT NULL THEN 'country'
                ELSE 'total' END AS node_level,
           coalesce(display_name, industry, sector, country) AS node_name,
           sum(round_even(round(value_eur * 1e6) / 1e4, 0)) / 100 AS amount_eur
    FROM labelled_returns WHERE on_latest_day AND value_eur IS NOT NULL
    GROUP BY investor_id, GROUPING SETS (
        (), (country), (sector), (sector, industry),
            (country, sector, industry, ticker, display_name))
), shares AS (
    SELECT *, max(amount_eur) FILTER (node_level = 'total') OVER (PARTITION BY investor_id)
        AS whole,
           round_even(round(100 * amount_eur / nullif(whole, 0) * 1e6) / 1e4, 0) / 100 AS share_pct
    FROM nodes
)
SELECT *, node_name
           || E' \n ' || regexp_replace(amount_eur::DECIMAL(38, 2)::VARCHAR, '\.00$|0$', '')
           || E' \n ' || regexp_replace(share_pct::DECIMAL(38, 2)::VARCHAR, '\.00$|0$', '')
           AS node_label
FROM shares
