-- Each earnings period as first delivered.
-- Uses: document_periods, period_items
WITH winners AS (
    SELECT DISTINCT ON (ticker, period_date) * FROM document_periods
    WHERE statement_name = 'Earnings' ORDER BY document_id, member_name
)
SELECT ticker, period_date, document_id, report_date,
       if(json_type(period, 'currency') = 'VARCHAR', period ->> 'currency', NULL) AS currency,
       max(item_value) FILTER (item_name = 'epsActual') AS eps_actual,
       max(item_value) FILTER (item_name = 'epsEstimate') AS eps_estimate,
       max(item_value) FILTER (item_name = 'epsDifference') AS eps_difference,
       max(item_value) FILTER (item_name = 'surprisePercent') AS surprise_percent
FROM winners
LEFT JOIN period_items USING (ticker, statement_name, period_date, document_id, member_name)
GROUP BY ALL
