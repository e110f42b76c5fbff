-- A rate for every calendar day.
-- Uses: fx_rates_refresh
WITH days AS (
    SELECT currency,
           unnest(generate_series(min(rate_date), DATE '2025-01-10', INTERVAL 1 DAY))::DATE AS day
    FROM fx_rates_refresh GROUP BY currency
)
SELECT d.currency, day AS rate_date, market_exchange_rate, r.rate_date AS observed_date
FROM days d ASOF JOIN fx_rates_refresh r ON d.currency = r.currency AND day >= r.rate_date
