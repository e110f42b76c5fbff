-- Each month's storage fee as a sale on the first of the next.
-- Uses: storage_fee_accrual, daily_fx_rates, first_benchmark_bars
WITH months AS (
    SELECT investor_id, last_day(accrual_date) + 1 AS transaction_date,
           round_even(sum(fee_grams), 3) AS posted_grams
    FROM storage_fee_accrual WHERE accrual_date < DATE '2025-01-01' GROUP BY 1, 2
), gold AS (
    SELECT price_date, closing_price FROM first_benchmark_bars
    WHERE ticker = 'GC.COMM' AND isfinite(closing_price)
)
SELECT investor_id, transaction_date, 'GC.COMM' AS ticker_raw, 'sell' AS transaction_type,
       'USD' AS transaction_currency, posted_grams / 31.1034768 AS quantity,
       0::DOUBLE AS transaction_price, 1::DOUBLE AS transaction_exchange_rate,
       quantity * closing_price AS transaction_fee_local,
       transaction_fee_local * market_exchange_rate AS transaction_fee_eur,
       0::DOUBLE AS transaction_amount_local, 0::DOUBLE AS transaction_amount_eur, posted_grams
FROM months
ASOF LEFT JOIN gold ON transaction_date >= price_date
LEFT JOIN daily_fx_rates ON currency = 'USD' AND rate_date = transaction_date
