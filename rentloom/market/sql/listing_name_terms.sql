-- uses: latest_listings
WITH relative AS (
    SELECT listing_name, rent / median(rent) OVER (PARTITION BY city_id, bedrooms) AS relative_rent
    FROM latest_listings
    WHERE city_id IS NOT NULL AND bedrooms IS NOT NULL)
SELECT term, count(*) AS listing_count, median(relative_rent) AS median_relative_rent
FROM (
    SELECT relative_rent, unnest(list_distinct(regexp_extract_all(lower(listing_name), '\pL+'))) AS term
    FROM relative)
WHERE length(term) >= 3
GROUP BY term
HAVING count(*) >= 5
