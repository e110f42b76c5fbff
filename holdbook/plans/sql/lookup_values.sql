-- The first entry with a value, per list and key.
SELECT list_name, lookup_key, arg_min(lookup_value, lookup_id) AS lookup_value
FROM ticker_lookups WHERE lookup_key IS NOT NULL AND lookup_value IS NOT NULL
GROUP BY ALL
