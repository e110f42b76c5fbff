-- The figures of each ticker's first usable document.
-- Uses: usable_documents, company_profiles
WITH sections AS (
    SELECT ticker, document, unnest([1, 2, 3, 4]) AS section_no,
           unnest(['Highlights', 'Valuation', 'Technicals', 'SharesStats']) AS section_name
    FROM usable_documents SEMI JOIN company_profiles USING (document_id)
), figures AS (
    SELECT DISTINCT ON (ticker, figure_name)
           ticker, member.key AS figure_name, section_name, member.value ->> '$' AS cell
    FROM (SELECT ticker, section_no, section_name, document -> section_name AS section
          FROM sections WHERE json_type(section) = 'OBJECT'), json_each(section) member
    WHERE member.type NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND NOT (section_name = 'Technicals' AND member.key IN (
          'SharesShort', 'SharesShortPriorMonth', 'ShortRatio', 'ShortPercent'))
    ORDER BY section_no
)
SELECT ticker, figure_name, section_name,
       CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END AS figure_value,
       if(figure_value IS NULL, cell, NULL) AS figure_text
FROM figures
