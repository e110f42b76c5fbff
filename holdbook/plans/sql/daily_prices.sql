-- The latest known closes on every calendar day.
-- Uses: first_price_bars
WITH days AS (
    SELECT ticker,
           unnest(generate_series(min(price_date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM first_price_bars GROUP BY ticker
)
SELECT d.ticker, day AS price_date, raw.closing_price, adjusted.closing_adjusted_price,
       total.adjusted_dividends_price, raw.price_date AS close_date
FROM days d
ASOF LEFT JOIN (FROM first_price_bars WHERE isfinite(closing_price)) raw
    ON d.ticker = raw.ticker AND day >= raw.price_date
ASOF LEFT JOIN (FROM first_price_bars WHERE isfinite(closing_adjusted_price)) adjusted
    ON d.ticker = adjusted.ticker AND day >= adjusted.price_date
ASOF LEFT JOIN (FROM first_price_bars WHERE isfinite(adjusted_dividends_price)) total
    ON d.ticker = total.ticker AND day >= total.price_date
