-- The deliveries of each kind and day, all of which wait before the first run.
SELECT input_name, DATE '1970-01-01' + floor(epoch(arrived_at) / 86400)::INT AS arrival_day,
       count(DISTINCT (id, place)) AS landed, landed AS waiting
FROM (SELECT 'broker_exports', landed_at, export_id, row_seq FROM broker_exports
      UNION ALL SELECT 'workbook_files', landed_at, workbook_id, 0 FROM workbook_files
      UNION ALL SELECT 'fx_series', fetched_at, observation_id, 0 FROM fx_series
      UNION ALL SELECT 'feed_files', fetched_at, file_id, 0 FROM feed_files
      UNION ALL SELECT 'live_quotes', received_at, quote_id, 0 FROM live_quotes
      UNION ALL SELECT 'fundamentals_docs', fetched_at, document_id, 0 FROM fundamentals_docs
     ) AS deliveries (input_name, arrived_at, id, place)
GROUP BY input_name, arrival_day
