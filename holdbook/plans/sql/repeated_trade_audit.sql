-- Trades that are booked more than once.
WITH alike AS (
    SELECT * EXCLUDE (entry_id), min(entry_id) AS first_entry_id, count(*) AS bookings
    FROM trade_ledger
    WHERE ticker IS NOT NULL AND transaction_date IS NOT NULL
      AND transaction_type IN ('buy', 'sell')
    GROUP BY ALL
)
SELECT first_entry_id, investor_id, transaction_date, ticker, bookings,
       (bookings - 1) * quantity AS excess_quantity,
       (bookings - 1) * transaction_amount_eur AS excess_cash_eur
FROM alike WHERE bookings > 1
