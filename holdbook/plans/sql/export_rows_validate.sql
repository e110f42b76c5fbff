-- Export rows with typed cells, each counted once.
WITH cleaned AS (
    SELECT DISTINCT export_id, row_seq, investor_id, institution,
           list_transform(
               [date_text, symbol, event_text, currency,
                quantity_text, price_text, rate_text, fee_text, total_text],
               lambda cell: nullif(nullif(trim(cell, ' ' || chr(9)), ''), 'NA')) AS cells
    FROM broker_exports
), typed AS (
    SELECT *,
           CASE WHEN institution IN ('broker', 'fund_house')
                     AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
                THEN try_strptime(cells[1], '%Y-%m-%d')
                WHEN institution = 'bank' AND regexp_full_match(cells[1], '\d\d?\.\d\d?\.\d{4}')
                THEN try_strptime(cells[1], '%d.%m.%Y')
                WHEN institution = 'vault'
                     AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(cells[1], '%Y-%m-%d %H:%M:%S')
           END::DATE AS transaction_date,
           list_transform(cells[5:9], lambda cell: CASE
               WHEN institution = 'broker' THEN replace(replace(cell, ' ', ''), ',', '.')
               WHEN institution = 'bank' THEN replace(cell, ',', '.')
               WHEN institution IN ('fund_house', 'vault') THEN cell END) AS plain,
           list_transform(plain, lambda cell: CASE
               WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS n
    FROM cleaned
)
SELECT export_id, row_seq, investor_id, institution, transaction_date,
       cells[2] AS symbol, cells[3] AS event_label, cells[4] AS currency,
       n[1] AS quantity, n[2] AS price, n[3] AS rate, n[4] AS fee, n[5] AS total,
       (list_count(cells[5:9]) - list_count(n)
        + (cells[1] IS NOT NULL AND transaction_date IS NULL)::INT)::INT AS bad_cells
FROM typed
