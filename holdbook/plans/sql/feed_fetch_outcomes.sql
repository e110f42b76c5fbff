-- A run's requests, answered from the newest landed files.
-- Uses: ticker_universe
WITH requests AS (
    SELECT ticker, unnest(CASE route WHEN 'market' THEN ['eod', 'div', 'splits']
                                     WHEN 'fund' THEN ['nav'] WHEN 'exchange' THEN ['exchange']
                                     ELSE ['eod'] END) AS feed
    FROM ticker_universe
    UNION
    SELECT lookup_key, 'eod' FROM ticker_lookups
    WHERE list_name IN ('index', 'commodity') AND lookup_key IS NOT NULL
), newest AS (
    SELECT DISTINCT ON (ticker, feed) * FROM feed_files ORDER BY file_id DESC
)
SELECT ticker, feed,
       CASE WHEN file_id IS NULL THEN 'missing' WHEN body IS NULL THEN 'failed' ELSE 'ok' END
           AS outcome,
       file_id, fetch_error, strlen(body) AS body_bytes
FROM requests LEFT JOIN newest USING (ticker, feed)
