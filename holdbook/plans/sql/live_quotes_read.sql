-- The usable live quotes.
WITH parsed AS (
    SELECT quote_id, if(json_valid(payload), payload, NULL) AS quote,
           list_transform(
               json_extract_string(quote, ['timestamp', 'open', 'high', 'low', 'close', 'volume']),
               lambda cell: CASE
                   WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND isfinite(try_cast(cell AS DOUBLE))
                   THEN try_cast(cell AS DOUBLE) END) AS n
    FROM live_quotes
)
SELECT quote_id, quote ->> 'code' AS ticker,
       make_timestamp(floor(n[1])::BIGINT * 1000000) AS quoted_at, quoted_at::DATE AS price_date,
       n[2] AS opening_price, n[3] AS highest_price, n[4] AS lowest_price, n[5] AS closing_price,
       n[5] AS closing_adjusted_price, n[5] AS adjusted_dividends_price, n[6] AS trading_volume,
       n[6] * n[5] AS turnover
FROM parsed
WHERE json_type(quote, 'code') = 'VARCHAR' AND n[2] IS NOT NULL AND n[1] BETWEEN 0 AND 9999999999
