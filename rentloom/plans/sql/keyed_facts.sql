-- The fact table without snapshot_key, which numbers its rows in no particular order.
-- uses: fact_rows, dim_listing, dim_location, dim_property
SELECT
    listing_key, location_key, property_key, strftime(full_date, '%Y%m%d')::int AS date_key,
    rent_min, rent_max, rent_representative, rent_bound_type, beds_avg, bath_avg, size_avg,
    rent_per_bed, rent_per_sqft, images_count, loaded_at
FROM fact_rows AS fact
JOIN dim_listing USING (listing_id)
JOIN dim_property USING (property_type, property_group)
JOIN dim_location AS place
  ON (fact.street, fact.postal_code, fact.longitude, fact.latitude)
     IS NOT DISTINCT FROM (place.street, place.postal_code, place.longitude, place.latitude)
