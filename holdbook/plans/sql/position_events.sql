-- Trades, dividends and splits per position and day.
-- Uses: countable_trades, countable_actions
WITH happenings AS (
    SELECT * FROM countable_trades WHERE transaction_date <= DATE '2024-12-31'
    UNION ALL BY NAME
    SELECT * FROM countable_actions
    JOIN (SELECT investor_id, ticker, min(transaction_date) AS opened_on
          FROM countable_trades GROUP BY ALL) USING (ticker)
    WHERE transaction_date >= opened_on
)
SELECT investor_id, ticker, transaction_date AS event_date,
       arg_max_null(financial_institution, entry_id) AS financial_institution,
       arg_max_null(transaction_type, entry_id) AS transaction_type,
       arg_max_null(transaction_currency, entry_id) AS transaction_currency,
       coalesce(sum(quantity), 0) AS trade_quantity,
       coalesce(sum(transaction_amount_eur), 0) AS trade_cash_eur,
       max(action_value) FILTER (action_kind = 'split') AS split_ratio,
       max(action_value) FILTER (action_kind = 'dividend') * coalesce(split_ratio, 1) AS dividend
FROM happenings GROUP BY 1, 2, 3
