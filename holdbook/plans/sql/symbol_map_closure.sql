-- Every chain of renames, walked one step at a time.
-- Uses: lookup_values
WITH RECURSIVE renames AS (
    SELECT lookup_key AS symbol, lookup_value AS target FROM lookup_values
    WHERE list_name = 'symbol_map'
), walks AS (
    SELECT symbol, symbol AS reached, [symbol] AS seen FROM renames
    UNION ALL
    SELECT w.symbol, r.target, list_append(seen, r.target)
    FROM walks w JOIN renames r ON r.symbol = w.reached
    WHERE NOT list_contains(seen, r.target)
), ends AS (
    SELECT symbol, arg_max(reached, len(seen)) AS reached, max(len(seen)) - 1 AS moves
    FROM walks GROUP BY symbol
)
SELECT e.symbol, if(r.symbol IS NULL, reached, NULL) AS final_ticker,
       if(r.symbol IS NULL, moves, NULL)::INT AS hops, r.symbol IS NOT NULL AS in_circle
FROM ends e LEFT JOIN renames r ON r.symbol = e.reached AND r.target <> r.symbol
