-- Company addresses in parts.
-- Uses: company_profiles, lookup_values
WITH parsed AS (
    SELECT ticker,
           list_transform(
               [regexp_replace(regexp_extract(address, '^[^,]*'), '\d', '', 'g'),
                regexp_extract(address, '(\d+)[,[:space:]]', 1),
                regexp_extract(address, '^[^,]*,([^,]*),', 1),
                regexp_extract(address, '[[:space:]]([A-Z]{1,2}),', 1),
                regexp_extract(address, ',([^,]*),[^,]*$', 1),
                regexp_extract(address, '[^,]*$')],
               lambda part: nullif(trim(regexp_replace(part, '[[:space:]]+', ' ', 'g'), ' '), ''))
                   AS p
    FROM company_profiles
)
SELECT ticker, p[1] AS street, p[2] AS house_number, p[3] AS city, p[4] AS state,
       coalesce(countries.lookup_value, p[5]) AS country,
       coalesce(codes.lookup_value, p[6]) AS postal_code
FROM parsed
LEFT JOIN lookup_values countries
    ON countries.list_name = 'country' AND countries.lookup_key = ticker
LEFT JOIN lookup_values codes ON codes.list_name = 'postal_code' AND codes.lookup_key = ticker
