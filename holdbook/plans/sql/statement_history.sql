-- The line items of each quarter as first delivered.
-- Uses: document_periods, period_items
SELECT * EXCLUDE (member_name) FROM period_items
SEMI JOIN (
    SELECT DISTINCT ON (ticker, statement_name, period_date) * FROM document_periods
    WHERE statement_name <> 'Earnings' ORDER BY document_id, member_name
) USING (statement_name, document_id, member_name)
