-- Doubtful valuations per position.
-- Uses: position_panel, daily_prices
WITH checked AS (
    SELECT investor_id, h.ticker, panel_date,
           unnest(['no_price', 'stale_price', 'no_rate', 'negative_holding']) AS issue,
           unnest([h.closing_price IS NULL, panel_date - close_date > 7,
                   market_exchange_rate IS NULL, quantity_cum < 0]) AS found
    FROM position_panel h LEFT JOIN daily_prices p
        ON p.ticker = h.ticker AND price_date = panel_date
    WHERE quantity_cum <> 0
)
SELECT investor_id, ticker, issue, count(*) AS days_affected, min(panel_date) AS first_date,
       max(panel_date) AS last_date
FROM checked WHERE found GROUP BY ALL
