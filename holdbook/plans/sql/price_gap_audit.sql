-- The weekdays between consecutive stored bars.
-- Uses: first_price_bars, feed_bars_read
WITH pairs AS (
    SELECT ticker, price_date AS bar_before,
           lead(price_date) OVER (PARTITION BY ticker ORDER BY price_date) AS bar_after
    FROM first_price_bars
), days AS (
    SELECT *, unnest(generate_series(bar_before + 1, bar_after - 1, INTERVAL 1 DAY))::DATE AS day
    FROM pairs
), landed AS (
    SELECT DISTINCT ticker, price_date AS day, true AS offered
    FROM feed_bars_read WHERE closing_price IS NOT NULL
)
SELECT ticker, bar_before, bar_after, count(*)::INT AS missing_weekdays,
       count(offered)::INT AS fillable_days
FROM days LEFT JOIN landed USING (ticker, day) WHERE isodow(day) <= 5 GROUP BY ALL
