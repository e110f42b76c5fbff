-- Located holdings with their return bands.
-- Uses: labelled_returns, address_geocode, company_profiles
SELECT investor_id, ticker, panel_date, display_name, address, lon, lat,
       local_index - 100 AS return_pct,
       list_max(list_filter([-100, -50, -30, -20, -10, 0, 10, 20, 50, 100],
                            lambda edge: edge <= round(local_index - 100, 6))) AS band_floor
FROM labelled_returns
JOIN address_geocode USING (ticker)
JOIN (SELECT ticker, address FROM company_profiles) USING (ticker)
WHERE on_last_day AND lon IS NOT NULL
