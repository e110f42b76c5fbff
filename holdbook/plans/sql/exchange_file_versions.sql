-- Each ticker's exchange downloads in order.
WITH named AS (
    SELECT file_id, ticker,
           regexp_extract(file_name, '^_SSE\d+_(\d{4}-\d\d-\d\d)(?: \((\d{1,9})\))?\.csv$',
                          ['day', 'copy']) AS parts,
           try_cast(parts['day'] AS DATE) AS file_date,
           coalesce(try_cast(parts['copy'] AS INT) + 1, 1) AS copy_number
    FROM feed_files WHERE feed = 'exchange' AND body IS NOT NULL
)
SELECT file_id, ticker, file_date, copy_number,
       lag(file_id) OVER versions IS NULL AS is_oldest,
       lead(file_id) OVER versions IS NULL AS is_newest, NOT is_newest AS is_superseded
FROM named WHERE file_date IS NOT NULL
WINDOW versions AS (PARTITION BY ticker ORDER BY file_date, copy_number, file_id)
