-- The worst one-day losses of the last day's holdings under every past weekday's moves.
-- Uses: position_panel, daily_prices, daily_fx_rates
WITH held AS (
    SELECT investor_id, ticker, transaction_currency, value_eur FROM position_panel
    WHERE panel_date = DATE '2024-12-31' AND quantity_cum <> 0 AND value_eur IS NOT NULL
), prices AS (
    SELECT investor_id, ticker, value_eur, price_date, adjusted_dividends_price
               * if(transaction_currency = 'EUR', 1, market_exchange_rate) AS price
    FROM held JOIN daily_prices USING (ticker)
    LEFT JOIN daily_fx_rates ON currency = transaction_currency AND rate_date = price_date
    WHERE isodow(price_date) <= 5
), scenarios AS (
    SELECT p.investor_id, -sum(p.value_eur * (p.price / eve.price - 1)) AS loss
    FROM prices p JOIN prices eve
      ON eve.investor_id = p.investor_id AND eve.ticker = p.ticker
     AND eve.price_date = p.price_date - if(isodow(p.price_date) = 1, 3, 1)
    WHERE p.price > 0 AND eve.price > 0 GROUP BY p.investor_id, p.price_date
), ranked AS (
    SELECT investor_id, list(loss ORDER BY loss DESC) AS losses FROM scenarios GROUP BY ALL
), tails AS (
    SELECT *, losses[:(len(losses) * (100 - confidence_pct) + 99) // 100] AS worst
    FROM (SELECT investor_id, sum(value_eur) AS exposure_eur, unnest([95, 99]) AS confidence_pct
          FROM held GROUP BY investor_id)
    LEFT JOIN ranked USING (investor_id)
)
SELECT investor_id, confidence_pct, coalesce(len(losses), 0) AS scenario_days, exposure_eur,
       worst[-1] AS var_eur, list_avg(worst) AS shortfall_eur
FROM tails
