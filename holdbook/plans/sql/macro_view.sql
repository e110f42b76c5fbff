-- Every index and commodity in the year to date, from 100.
-- Uses: first_benchmark_bars
SELECT ticker, price_date, series_kind, series_name,
       (price_date - min(price_date) OVER series)::INT AS days_elapsed,
       100 * level / nullif(first_value(level) OVER series, 0) AS index_level,
       CASE WHEN days_elapsed >= 250 AND index_level >= 0
            THEN 100 * (pow(index_level / 100, 365.25 / (days_elapsed + 1)) - 1) END
           AS annualized_pct
FROM first_benchmark_bars WHERE year(price_date) = 2024
WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
