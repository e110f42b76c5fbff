-- Stored splits beside the jumps that prices show.
-- Uses: first_price_bars, countable_actions
WITH steps AS (
    SELECT ticker, lag(price_date) OVER series AS bar_before, price_date,
           closing_price / closing_adjusted_price
               / lag(closing_price / closing_adjusted_price) OVER series AS implied_ratio
    FROM first_price_bars
    WHERE price_date <= DATE '2024-12-31' AND isfinite(closing_price) AND closing_price > 0
      AND isfinite(closing_adjusted_price) AND closing_adjusted_price > 0
    WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
), compared AS (
    SELECT steps.*, product(action_value) AS recorded_ratio
    FROM steps
    LEFT JOIN countable_actions a
        ON a.ticker = steps.ticker AND action_kind = 'split'
       AND transaction_date > bar_before AND transaction_date <= price_date
    GROUP BY ALL
)
SELECT *, CASE WHEN recorded_ratio IS NULL THEN 'unrecorded'
               WHEN abs(ln(implied_ratio / recorded_ratio)) < ln(1.2) THEN 'confirmed'
               ELSE 'contradicted' END AS finding
FROM compared WHERE recorded_ratio IS NOT NULL OR abs(ln(implied_ratio)) >= ln(1.2)
