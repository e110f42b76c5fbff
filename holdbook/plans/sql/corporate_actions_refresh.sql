-- The stored dividends and splits after a refresh.
-- Uses: feed_lines, ticker_universe
WITH announced AS (
    SELECT file_id, line_no, ticker, line_date AS transaction_date,
           if(feed = 'div', 'dividend', 'split') AS action_kind,
           CASE WHEN feed = 'div' AND header = 'Date,Dividends' THEN n[2]
                WHEN feed = 'splits' AND header = 'Date,"Stock Splits"' AND len(n) = 3
                THEN n[3] / nullif(n[2], 0) END AS action_value
    FROM feed_lines SEMI JOIN (FROM ticker_universe WHERE route = 'market') USING (ticker)
    WHERE NOT is_last AND line_date IS NOT NULL
), winners AS (
    SELECT DISTINCT ON (ticker, transaction_date, action_kind) * FROM announced
    WHERE isfinite(action_value) AND action_value > 0 ORDER BY file_id DESC, line_no DESC
)
SELECT * EXCLUDE (action_id), false AS is_new FROM corporate_actions
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, line_no), true AS is_new
FROM winners ANTI JOIN corporate_actions USING (ticker, transaction_date, action_kind)
