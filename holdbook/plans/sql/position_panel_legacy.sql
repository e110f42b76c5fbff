-- The panel under the earlier split and filling rules.
-- Uses: position_events, daily_prices, fx_rates_refresh
WITH days AS (
    SELECT investor_id, ticker,
           unnest(generate_series(min(event_date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE
               AS event_date
    FROM position_events GROUP BY investor_id, ticker
), changes AS (
    SELECT *, sum(trade_quantity) OVER history AS traded,
           if(split_ratio IS NULL, trade_quantity, traded / split_ratio - traded) AS change
    FROM days LEFT JOIN position_events USING (investor_id, ticker, event_date)
    WINDOW history AS (PARTITION BY investor_id, ticker ORDER BY event_date)
), held AS (
    SELECT investor_id, ticker, event_date AS panel_date, transaction_type,
           round_even(sum(change) OVER history, 4) AS quantity_cum,
           last_value(transaction_currency IGNORE NULLS) OVER history AS transaction_currency
    FROM changes WINDOW history AS (PARTITION BY investor_id, ticker ORDER BY event_date)
), quoted AS (
    SELECT h.* EXCLUDE (transaction_type),
           last_value(closing_price IGNORE NULLS) OVER (
               PARTITION BY investor_id, h.ticker ORDER BY panel_date) AS closing_price,
           if(transaction_currency = 'EUR', 1, last_value(market_exchange_rate IGNORE NULLS) OVER (
               PARTITION BY investor_id, transaction_currency ORDER BY panel_date))
               AS market_exchange_rate
    FROM held h
    LEFT JOIN daily_prices p
        ON p.ticker = h.ticker AND price_date = panel_date AND close_date = panel_date
    LEFT JOIN fx_rates_refresh ON currency = transaction_currency AND rate_date = panel_date
    WHERE quantity_cum <> 0 OR transaction_type IS NOT NULL
)
SELECT *, quantity_cum * closing_price * market_exchange_rate AS value_eur FROM quoted
