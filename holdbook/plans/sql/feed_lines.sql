-- Every line of every feed file, with its first cell as a date and all cells as numbers.
WITH files AS (
    SELECT *, regexp_split_to_array(regexp_replace(body, '\r?\n$', ''), '\r?\n') AS lines
    FROM feed_files
), numbered AS (
    SELECT file_id, feed, ticker, file_name, lines[1] AS header, len(lines) AS line_count,
           generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
), cut AS (
    SELECT *, string_split(line, if(feed IN ('nav', 'exchange'), ';', ',')) AS raw,
           if(feed = 'splits', [raw[1]] || string_split(raw[2], '/'), raw) AS parts,
           list_transform(parts, lambda cell, place: trim(
               replace(cell, ',', if(place = 6, '', '.')), ' ' || chr(9))) AS cells,
           trim(raw[1], ' ' || chr(9)) AS date_cell
    FROM numbered
)
SELECT file_id, feed, ticker, file_name, header, line_no, line_no = line_count AS is_last,
       CASE WHEN feed = 'nav' AND regexp_full_match(date_cell, '\d\d?\.\d\d?\.\d{4}')
            THEN try_strptime(date_cell, '%d.%m.%Y')
            WHEN feed <> 'nav' AND regexp_full_match(date_cell, '\d{4}-\d\d-\d\d')
            THEN try_strptime(date_cell, '%Y-%m-%d') END::DATE AS line_date,
       list_transform(cells, lambda cell: CASE
           WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS n
FROM cut
