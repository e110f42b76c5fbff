-- The three best and three worst current holdings in the year to date.
-- Uses: labelled_returns
WITH this_year AS (
    SELECT *, closing_adjusted_price * market_exchange_rate AS price,
           price / nullif(first_value(price) OVER (
               PARTITION BY investor_id, ticker ORDER BY panel_date), 0) AS growth
    FROM labelled_returns WHERE panel_date >= DATE '2024-01-01'
), ranked AS (
    SELECT investor_id, ticker, display_name,
           round_even(round(100 * (growth - 1) * 1e6) / 1e4, 0) / 100 AS return_pct,
           rank() OVER (PARTITION BY investor_id ORDER BY return_pct)
               + (count(*) OVER (PARTITION BY investor_id, return_pct) - 1) / 2 AS mean_rank
    FROM this_year WHERE on_latest_day AND growth IS NOT NULL
)
SELECT * FROM ranked
QUALIFY mean_rank <= 3 OR mean_rank >= max(mean_rank) OVER (PARTITION BY investor_id) - 2
