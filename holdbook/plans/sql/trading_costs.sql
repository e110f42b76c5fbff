-- Each investor's yearly fees at each institution.
-- Uses: countable_trades, daily_value_and_flows
WITH marked AS (
    SELECT *, if(isfinite(transaction_fee_eur), transaction_fee_eur, 0) AS fee,
           coalesce(financial_institution = 'vault' AND transaction_type = 'sell'
                    AND transaction_price = 0, false) AS is_storage
    FROM countable_trades WHERE transaction_date <= DATE '2024-12-31'
), charges AS (
    SELECT investor_id, financial_institution, year(transaction_date)::INT AS calendar_year,
           count(*) FILTER (NOT is_storage) AS trade_count,
           sum(if(is_storage, 0, abs(transaction_amount_eur))) AS traded_eur,
           sum(if(is_storage, 0, fee)) AS trading_fees_eur,
           -sum(if(is_storage, fee, 0)) AS storage_fees_eur
    FROM marked GROUP BY ALL
), held AS (
    SELECT investor_id, year(panel_date)::INT AS calendar_year,
           avg(total_value_eur) AS average_value_eur
    FROM daily_value_and_flows GROUP BY ALL
)
SELECT charges.*, if(traded_eur > 0.001, 100 * trading_fees_eur / traded_eur, NULL) AS fee_pct,
       average_value_eur,
       if(average_value_eur > 0.001,
          100 * (trading_fees_eur + storage_fees_eur) / average_value_eur, NULL) AS cost_pct
FROM charges LEFT JOIN held USING (investor_id, calendar_year)
