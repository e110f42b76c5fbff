-- Each ticker's profile from its first usable document.
-- Uses: usable_documents
WITH chosen AS (
    SELECT DISTINCT ON (ticker) ticker, document_id,
           list_transform(
               json_extract(document -> 'General', [
                   'Exchange', 'Address', 'Name', 'CountryName', 'CountryISO', 'Sector', 'Industry',
                   'GicSector', 'GicGroup', 'GicIndustry', 'GicSubIndustry', 'FullTimeEmployees',
                   'UpdatedAt']),
               lambda member: if(json_type(member) IN ('OBJECT', 'ARRAY'), NULL, member ->> '$'))
                   AS m
    FROM usable_documents ORDER BY document_id
)
SELECT ticker, document_id, m[1] AS exchange_code, m[2] AS address, m[3] AS company_name,
       m[4] AS exchange_country, m[5] AS exchange_country_iso, m[6] AS sector, m[7] AS industry,
       m[8] AS sector_gic, m[9] AS group_gic, m[10] AS industry_gic, m[11] AS subindustry_gic,
       if(regexp_full_match(m[12], '[+-]?\d+(\.0*)?'), try_cast(m[12] AS BIGINT), NULL)
           AS employees,
       if(regexp_full_match(m[13], '\d{4}-\d\d-\d\d'), try_cast(m[13] AS DATE), NULL) AS updated_at
FROM chosen
