-- Each investor's headline figures for the last three months.
-- Uses: position_panel, account_indices
WITH positions AS (
    SELECT investor_id,
           100 * (arg_max_null(adjusted_dividends_price, panel_date)
                  / nullif(arg_min_null(adjusted_dividends_price, panel_date), 0) - 1) AS gained,
           sum(trade_cash_eur) FILTER (transaction_type = 'buy') AS bought,
           sum(trade_cash_eur) FILTER (transaction_type = 'sell') AS sold
    FROM position_panel WHERE panel_date >= DATE '2024-09-30' GROUP BY investor_id, ticker
), last_days AS (
    SELECT DISTINCT ON (investor_id) investor_id, panel_date, twr_index, total_value_eur
    FROM account_indices WHERE account = 'recent' ORDER BY panel_date DESC
), figures AS (
    SELECT investor_id, panel_date, round_even(round(total_value_eur * 1e6) / 1e5, 0) / 10 AS worth,
           list_transform(
               [twr_index - 100, max(gained), min(gained), abs(coalesce(sum(bought), 0)),
                abs(coalesce(sum(sold), 0))],
               lambda figure: round_even(round(figure * 1e6) / 1e4, 0) / 100) AS f
    FROM last_days JOIN positions USING (investor_id)
    GROUP BY investor_id, panel_date, twr_index, total_value_eur
), shown AS (
    SELECT *, list_transform([f[1], worth], lambda figure: translate(
               regexp_replace(format('{:,.2f}', if(figure = 0, 0, figure)), '\.00$|0$', ''),
               ',.', ' ,')) AS texts
    FROM figures
)
SELECT investor_id, panel_date AS last_date, f[1] AS return_pct, worth AS value_eur,
       f[2] AS best_return_pct, f[3] AS worst_return_pct, f[4] AS purchases_eur, f[5] AS sales_eur,
       texts[1] AS return_text, texts[2] AS value_text
FROM shown
