-- Every holding's returns since its first day.
-- Uses: position_panel
WITH growth AS (
    SELECT investor_id, ticker, panel_date, panel_date - min(panel_date) OVER history AS days,
           adjusted_dividends_price AS p, p * market_exchange_rate AS total,
           closing_adjusted_price * market_exchange_rate AS plain,
           p / nullif(first_value(p) OVER history, 0) AS local_growth,
           p / nullif(lag(p) OVER history, 0) AS daily_growth,
           total / nullif(first_value(total) OVER history, 0) AS total_growth,
           plain / nullif(first_value(plain) OVER history, 0) AS plain_growth
    FROM position_panel WINDOW history AS (PARTITION BY investor_id, ticker ORDER BY panel_date)
)
SELECT investor_id, ticker, panel_date, 100 * local_growth AS local_index, daily_growth,
       total_growth - 1 AS total_return_eur,
       round_even(round(100 * (plain_growth - 1) * 1e6) / 1e4, 0) / 100 AS return_eur_pct,
       CASE WHEN days >= 250 AND local_growth >= 0
            THEN 100 * (pow(local_growth, 365.25 / (days + 1)) - 1) END AS annualized_pct
FROM growth
