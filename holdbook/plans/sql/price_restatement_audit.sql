-- How fresh prices disagree with stored ones.
-- Uses: first_price_bars, fresh_price_bars
WITH pairs AS (
    SELECT ticker, price_date,
           isfinite(s.closing_price) AND abs(f.closing_price - s.closing_price) > 1e-9 AS moved,
           isfinite(s.adjusted_dividends_price)
               AND abs(f.adjusted_dividends_price - s.adjusted_dividends_price) > 1e-9 AS restated,
           f.adjusted_dividends_price / nullif(s.adjusted_dividends_price, 0) AS change
    FROM first_price_bars s JOIN fresh_price_bars f USING (ticker, price_date)
)
SELECT ticker, count(*) AS compared_days, count(*) FILTER (moved) AS close_changes,
       count(*) FILTER (restated) AS adjusted_changes,
       min(price_date) FILTER (restated) AS first_changed_date,
       max(price_date) FILTER (restated) AS last_changed_date,
       min(change) FILTER (restated) AS min_ratio, max(change) FILTER (restated) AS max_ratio
FROM pairs GROUP BY ticker
