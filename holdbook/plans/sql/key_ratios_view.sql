-- The key ratios of the securities held in the last three months.
-- Uses: running_holdings, current_financials
WITH companies AS (
    SELECT ticker, map(list(figure_name), list(figure_value)) AS f
    FROM current_financials GROUP BY ticker
), held AS (
    SELECT DISTINCT investor_id, ticker FROM running_holdings WHERE panel_date >= DATE '2024-09-30'
)
SELECT investor_id, ticker, f['TrailingPE'] AS pe_trailing, f['ForwardPE'] AS pe_forward,
       f['PriceSalesTTM'] AS price_to_sales, f['PriceBookMRQ'] AS price_to_book,
       f['EnterpriseValueRevenue'] AS ev_sales, f['EnterpriseValueEbitda'] AS ev_ebitda,
       f['Beta'] AS beta, f['MarketCapitalizationMln'] AS market_cap, f['EarningsShare'] AS eps,
       f['DilutedEpsTTM'] AS eps_diluted, f['QuarterlyRevenueGrowthYOY'] AS revenue_growth,
       f['QuarterlyEarningsGrowthYOY'] AS earnings_growth, f['DividendShare'] AS dividend_share,
       f['DividendYield'] AS dividend_yield, f['PercentInsiders'] AS insiders_ratio,
       f['PercentInstitutions'] AS institutions_ratio, f['ShortRatio'] AS short_ratio,
       100 * f['ReturnOnEquityTTM'] AS roe, 100 * f['ReturnOnAssetsTTM'] AS roa,
       100 * f['OperatingMarginTTM'] AS operating_margin
FROM held JOIN companies USING (ticker)
