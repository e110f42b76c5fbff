-- The numeric members of every period.
-- Uses: document_periods
SELECT ticker, statement_name, period_date, member.key AS item_name, document_id, filing_date,
       if(json_type(period, 'currency_symbol') = 'VARCHAR', period ->> 'currency_symbol', NULL)
           AS currency_symbol,
       try_cast(member.value ->> '$' AS DOUBLE) AS item_value, member_name
FROM document_periods, json_each(period) member
WHERE member.key NOT IN ('date', 'filing_date', 'currency_symbol') AND isfinite(item_value)
  AND regexp_full_match(member.value ->> '$', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
