-- uses: flatten_listing_feed
WITH sides AS (
    SELECT amenity, bedrooms, postal_fsa, has_it IS TRUE AS has_it, count(*) AS listings, avg(rent) AS rent
    FROM (
        SELECT
            *, unnest(['cats', 'dogs', 'parking', 'new_building', 'renovated']) AS amenity,
            unnest([allows_cats, allows_dogs, has_parking, year_built >= 2010, year_renovated IS NOT NULL]) AS has_it
        FROM flatten_listing_feed
        WHERE is_latest AND rent IS NOT NULL)
    GROUP BY ALL)
SELECT
    amenity, bedrooms, count(*) AS area_count,
    sum(yes.listings)::bigint AS with_count, sum(lacking.listings)::bigint AS without_count,
    sum(yes.listings * yes.rent / lacking.rent) / sum(yes.listings) AS rent_ratio
FROM sides AS yes JOIN sides AS lacking USING (amenity, bedrooms, postal_fsa)
WHERE yes.has_it AND NOT lacking.has_it
GROUP BY ALL
