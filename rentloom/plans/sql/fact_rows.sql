-- The staged rows that become facts, without surrogate keys.
-- uses: classified_listings
SELECT
    * REPLACE (rent_min_clean AS rent_min, rent_max_clean AS rent_max, stored_type AS property_type),
    rent_avg AS rent_representative,
    rent_avg / nullif(beds_avg, 0) AS rent_per_bed,
    rent_avg / size_avg AS rent_per_sqft
FROM classified_listings
WHERE loaded_at IS NOT NULL
  AND NOT (invalid_rent_range OR invalid_beds_range OR invalid_bath_range OR invalid_size_range)
  AND coalesce(street, postal_code, longitude::text, latitude::text) IS NOT NULL
