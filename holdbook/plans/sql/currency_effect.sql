-- Monthly gains split between exchange rates and securities.
-- Uses: position_panel
SELECT investor_id, transaction_currency, date_trunc('month', d.panel_date)::DATE AS month_start,
       count(*) AS position_days,
       sum(d.value_eur - eve.value_eur + d.trade_cash_eur + d.dividend_eur) AS gain_eur,
       sum(eve.value_eur * (d.market_exchange_rate / eve.market_exchange_rate - 1))
           AS currency_gain_eur,
       gain_eur - currency_gain_eur AS security_gain_eur
FROM position_panel d
JOIN (SELECT * REPLACE (panel_date + 1 AS panel_date) FROM position_panel) eve
    USING (investor_id, ticker, transaction_currency, panel_date)
WHERE d.value_eur IS NOT NULL AND eve.value_eur IS NOT NULL AND eve.quantity_cum <> 0
GROUP BY 1, 2, 3
