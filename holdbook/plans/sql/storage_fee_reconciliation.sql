-- Booked storage fees beside reported ones.
-- Uses: storage_fee_postings, export_rows_validate
WITH fees AS (
    SELECT investor_id, transaction_date, posted_grams AS posted FROM storage_fee_postings
    UNION ALL BY NAME
    SELECT investor_id, transaction_date, quantity AS reported FROM export_rows_validate
    WHERE institution = 'vault' AND event_label = 'storage_fee'
      AND transaction_date <= DATE '2025-01-10'
)
SELECT investor_id, date_trunc('month', transaction_date)::DATE AS month_start,
       sum(posted) AS posted_grams, sum(reported) AS reported_grams,
       coalesce(posted_grams, 0) - coalesce(reported_grams, 0) AS gap_grams
FROM fees GROUP BY 1, 2
