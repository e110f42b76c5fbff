-- Each investor's best and worst securities.
-- Uses: labelled_returns
WITH sides AS (
    SELECT *, unnest(['best', 'worst']) AS side, round((local_index - 100) * 1e6) AS score
    FROM labelled_returns WHERE on_last_day AND local_index IS NOT NULL
)
SELECT investor_id, side, ticker, display_name, round_even(score / 1e4, 0) / 100 AS return_pct
FROM sides
QUALIFY rank() OVER (PARTITION BY investor_id, side ORDER BY if(side = 'best', -score, score)) = 1
