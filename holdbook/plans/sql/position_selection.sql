-- Recent direct EUR and USD holdings in the home markets.
-- Uses: institution_panel, security_classes
SELECT * FROM institution_panel JOIN security_classes USING (ticker)
WHERE panel_date >= DATE '2024-09-30' AND transaction_currency IN ('EUR', 'USD')
  AND country IN ('Finland', 'United States', 'ETF', 'Muut')
