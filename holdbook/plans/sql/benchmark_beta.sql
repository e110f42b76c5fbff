-- Every security's returns regressed on the market's.
-- Uses: first_price_bars, first_benchmark_bars
WITH returns AS (
    SELECT s.ticker, level / lag(level) OVER series - 1 AS x,
           s.adjusted_dividends_price / lag(s.adjusted_dividends_price) OVER series - 1 AS y
    FROM first_price_bars s JOIN first_benchmark_bars m USING (price_date)
    WHERE m.ticker = 'ATL400.INDX' AND level > 0
      AND isfinite(s.adjusted_dividends_price) AND s.adjusted_dividends_price > 0
    WINDOW series AS (PARTITION BY s.ticker ORDER BY price_date)
)
SELECT ticker, count(x) AS observations,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM returns GROUP BY ticker HAVING observations >= 30
