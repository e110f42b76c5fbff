-- Share counts per day, event by event, in each scope: everything, the broker and the vault
-- together, and every institution alone.
-- Uses: position_events
WITH RECURSIVE carried AS (
    SELECT * REPLACE (last_value(transaction_currency IGNORE NULLS) OVER (
               PARTITION BY investor_id, ticker ORDER BY event_date) AS transaction_currency),
           ['all', 'only ' || financial_institution,
            if(financial_institution IN ('broker', 'vault'), 'direct', NULL)] AS counts_in
    FROM position_events
), scopes AS (
    SELECT investor_id, ticker, scope, min(event_date) AS entered_on
    FROM (SELECT *, unnest(counts_in) AS scope FROM carried) WHERE scope IS NOT NULL GROUP BY ALL
), events AS MATERIALIZED (
    SELECT * EXCLUDE (counts_in, entered_on) REPLACE (
               if(list_contains(counts_in, scope), trade_quantity, 0) AS trade_quantity,
               if(list_contains(counts_in, scope), trade_cash_eur, 0) AS trade_cash_eur),
           event_date = entered_on AS is_first,
           row_number() OVER (ORDER BY investor_id, ticker, scope, event_date) AS step
    FROM carried JOIN scopes USING (investor_id, ticker) WHERE event_date >= entered_on
), counted AS (
    SELECT step, trade_quantity AS held FROM events WHERE is_first
    UNION ALL
    SELECT e.step, held / coalesce(split_ratio, 1) + trade_quantity
    FROM counted c JOIN events e ON e.step = c.step + 1 AND NOT is_first
), days AS (
    SELECT investor_id, ticker, scope,
           unnest(generate_series(entered_on, DATE '2024-12-31', INTERVAL 1 DAY))::DATE
               AS event_date
    FROM scopes
)
SELECT scope, investor_id, ticker, event_date
    AS panel_date, financial_institution, transaction_type,
       currency AS transaction_currency, coalesce(trade_quantity, 0) AS trade_quantity,
       coalesce(trade_cash_eur, 0) AS trade_cash_eur, split_ratio, dividend, quantity_cum
FROM days
ASOF JOIN (SELECT investor_id, ticker, scope, event_date, transaction_currency AS currency,
                  round_even(held, 4) AS quantity_cum
           FROM events JOIN counted USING (step)) USING (investor_id, ticker, scope, event_date)
LEFT JOIN events USING (investor_id, ticker, scope, event_date)
WHERE quantity_cum <> 0 OR transaction_type IS NOT NULL
