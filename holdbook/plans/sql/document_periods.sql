-- Every dated period of the earnings history and the quarterly statements.
-- Uses: usable_documents
WITH histories AS (
    SELECT ticker, document_id,
           unnest(['Earnings', 'Balance_Sheet', 'Income_Statement', 'Cash_Flow']) AS statement_name,
           unnest(json_extract(document, [
               '$.Earnings.History', '$.Financials.Balance_Sheet.quarterly',
               '$.Financials.Income_Statement.quarterly',
               '$.Financials.Cash_Flow.quarterly'])) AS history
    FROM usable_documents
), periods AS (
    SELECT ticker, statement_name, document_id, member.key AS member_name, member.value AS period,
           list_transform(
               json_extract_string(member.value, ['date', 'reportDate', 'filing_date']),
               lambda cell: if(regexp_full_match(cell, '\d{4}-\d\d-\d\d'),
                               try_cast(cell AS DATE), NULL)) AS dates
    FROM (FROM histories WHERE json_type(history) = 'OBJECT'), json_each(history) member
)
SELECT * EXCLUDE (dates), dates[1] AS period_date, dates[2] AS report_date, dates[3] AS filing_date
FROM periods WHERE dates[1] IS NOT NULL
