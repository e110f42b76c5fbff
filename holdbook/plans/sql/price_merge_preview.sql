-- The years that a price merge opens, found by comparing bars instead of digests.
-- Uses: first_price_bars, fresh_price_bars, ticker_universe
WITH years AS (
    SELECT ticker, year(price_date)::INT AS year, count(*) AS bars,
           min(price_date) AS first_date, max(price_date) AS last_date
    FROM price_bars GROUP BY ALL
), accepted AS (
    SELECT ticker, coalesce(max(price_date) FILTER (NOT provisional) + 1, min(first_trade_date))
               AS first_accepted
    FROM ticker_universe LEFT JOIN first_price_bars USING (ticker) GROUP BY ALL
), days AS (
    SELECT ticker, price_date, year(price_date)::INT AS year, s.provisional,
           s.bar_id IS NOT NULL AS is_stored, f.bar_source IS NOT NULL AS is_fresh,
           s.closing_adjusted_price IS DISTINCT FROM f.closing_adjusted_price
               OR s.adjusted_dividends_price IS DISTINCT FROM f.adjusted_dividends_price
               OR is_stored <> is_fresh AS differs
    FROM first_price_bars s FULL JOIN fresh_price_bars f USING (ticker, price_date)
)
SELECT ticker, year, count(*) FILTER (is_stored) AS stored_days,
       (count(*) FILTER (provisional))::INT AS provisional_days,
       max(price_date) FILTER (NOT provisional) AS newest_final_date,
       coalesce(
           min(bars) > stored_days
           OR bool_or(is_fresh AND (provisional OR price_date >= first_accepted))
           OR bool_or(is_fresh) FILTER (price_date BETWEEN first_date AND last_date)
               AND bool_or(differs) FILTER (price_date BETWEEN first_date AND last_date),
           false) AS is_open
FROM years FULL JOIN days USING (ticker, year) LEFT JOIN accepted USING (ticker)
GROUP BY ticker, year HAVING is_open OR min(bars) > 0
