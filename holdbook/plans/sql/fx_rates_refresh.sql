-- EUR per dollar and per penny, from the first usable pull of each day.
SELECT DISTINCT ON (symbol, rate_date)
       if(symbol = 'ECB/EURUSD', 'USD', 'GBX') AS currency, rate_date,
       1 / fx_value / if(symbol = 'ECB/EURUSD', 1, 100) AS market_exchange_rate
FROM fx_series
WHERE symbol IN ('ECB/EURUSD', 'ECB/EURGBP') AND isfinite(fx_value) AND fx_value > 0
  AND rate_date BETWEEN DATE '1970-01-01' AND DATE '2025-01-10'
ORDER BY observation_id
