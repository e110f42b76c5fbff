-- The first usable dividend and split of each ticker and date.
SELECT DISTINCT ON (ticker, transaction_date, action_kind) * FROM corporate_actions
WHERE action_kind IN ('dividend', 'split') AND isfinite(action_value) AND action_value > 0
  AND transaction_date <= DATE '2024-12-31'
ORDER BY action_id
