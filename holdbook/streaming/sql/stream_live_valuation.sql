-- Year-end holdings at the newest live prices.
-- Uses: position_panel, live_quotes_read
WITH live AS (
    SELECT DISTINCT ON (ticker) ticker, quoted_at, closing_price AS live_price
    FROM live_quotes_read WHERE closing_price > 0 ORDER BY quoted_at DESC, quote_id DESC
)
SELECT investor_id, count(*) AS positions, count(live_price) AS quoted_positions,
       coalesce(sum(value_eur), 0) AS stored_value_eur,
       coalesce(sum(quantity_cum * market_exchange_rate * coalesce(live_price, closing_price)), 0)
           AS live_value_eur,
       max(quoted_at) AS newest_quote_at
FROM position_panel LEFT JOIN live USING (ticker)
WHERE panel_date = DATE '2024-12-31' AND quantity_cum <> 0 GROUP BY investor_id
