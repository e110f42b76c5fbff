-- The gold balance and its fee, followed day by day.
-- Uses: export_rows_validate
WITH RECURSIVE moves AS (
    SELECT investor_id, transaction_date,
           coalesce(sum(quantity) FILTER (event_label <> 'storage_fee'), 0) AS grams
    FROM export_rows_validate
    WHERE institution = 'vault' AND transaction_date <= DATE '2025-01-01'
    GROUP BY ALL
), days AS (
    SELECT investor_id, min(transaction_date) AS accrual_date,
           arg_min(grams, transaction_date) AS traded_grams,
           arg_min(grams, transaction_date) AS balance_grams, 0::DOUBLE AS fee_grams
    FROM moves GROUP BY investor_id
    UNION ALL
    SELECT d.investor_id, accrual_date + 1, coalesce(grams, 0),
           (1 - 0.0099::DOUBLE / 365.25) * balance_grams + coalesce(grams, 0),
           -0.0099::DOUBLE / 365.25 * balance_grams
    FROM days d
    LEFT JOIN moves m ON m.investor_id = d.investor_id AND m.transaction_date = accrual_date + 1
    WHERE accrual_date < DATE '2025-01-01'
)
SELECT * FROM days
