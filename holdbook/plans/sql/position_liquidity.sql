-- Every position's day with volume, turnover and the days that it takes to trade.
-- Uses: position_panel, first_price_bars
WITH turnovers AS (
    SELECT ticker, price_date, trading_volume * closing_price AS turnover,
           list_avg(list(turnover) OVER (PARTITION BY ticker ORDER BY price_date ROWS 19 PRECEDING))
               AS usual
    FROM first_price_bars WHERE isfinite(trading_volume) AND isfinite(closing_price)
)
SELECT investor_id, p.ticker, panel_date, value_eur, trading_volume, turnover,
       usual * market_exchange_rate AS average_turnover_eur,
       if(average_turnover_eur > 0.001, abs(value_eur) / average_turnover_eur, NULL)
           AS days_to_trade
FROM position_panel p
ASOF LEFT JOIN (FROM first_price_bars WHERE isfinite(trading_volume)) v
    ON p.ticker = v.ticker AND panel_date >= v.price_date
ASOF LEFT JOIN turnovers t ON p.ticker = t.ticker AND panel_date >= t.price_date
