-- The named indices and commodities in sorted order, with their dates and those of all indices.
SELECT series_kind, series_name,
       row_number() OVER (PARTITION BY series_kind ORDER BY series_name)::INT AS sort_position,
       min(price_date) AS first_date, max(price_date) AS last_date,
       (SELECT min(price_date) FROM benchmark_bars WHERE series_kind = 'index') AS range_min,
       (SELECT max(price_date) FROM benchmark_bars WHERE series_kind = 'index') AS range_max
FROM benchmark_bars WHERE series_name IS NOT NULL GROUP BY series_kind, series_name
