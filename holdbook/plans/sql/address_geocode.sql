-- The first form of each address that the gazetteer has.
-- Uses: address_parts
WITH forms AS (
    SELECT ticker, ', ' || postal_code || ', ' || city || ', ' AS middle,
           coalesce(state, '') || ', ' || country AS region,
           [street || ', ' || house_number || middle || country,
            street || middle || country,
            street || middle || country,
            house_number || ', ' || street || middle || region,
            street || middle || region,
            postal_code || ', ' || city || ', ' || region] AS candidates
    FROM address_parts
), found AS (
    SELECT DISTINCT ON (ticker) ticker, candidate_no, address AS matched_address, lon, lat
    FROM (SELECT ticker, generate_subscripts(candidates, 1)::INT AS candidate_no,
                 unnest(candidates) AS address FROM forms)
    JOIN gazetteer USING (address)
    WHERE lon IS NOT NULL AND lat IS NOT NULL ORDER BY candidate_no, place_id
)
SELECT * FROM (SELECT ticker FROM address_parts) LEFT JOIN found USING (ticker)
