-- Each investor's latest securities by local total return.
-- Uses: labelled_returns
SELECT investor_id, ticker, panel_date, display_name, country,
       local_index - 100 AS return_local_pct, return_eur_pct,
       row_number() OVER (PARTITION BY investor_id
                          ORDER BY round(local_index - 100, 6) DESC NULLS LAST, display_name, ticker
                         )::INT AS ranking
FROM labelled_returns WHERE on_latest_day
