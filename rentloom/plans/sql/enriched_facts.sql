-- The wide mart without snapshot_key, which numbers its rows in no particular order.
-- uses: fact_rows, dim_listing
SELECT
    listing_id, dim_listing.listing_name, street, postal_code, postal_fsa, longitude, latitude,
    property_type, property_group, false AS is_auxiliary_listing,
    strftime(full_date, '%Y%m%d')::int AS date_key, full_date,
    year(full_date)::int AS year, month(full_date)::int AS month, quarter(full_date)::int AS quarter,
    rent_min, rent_max, rent_representative, rent_bound_type, beds_avg, bath_avg, size_avg,
    rent_per_bed, rent_per_sqft, images_count, loaded_at
FROM fact_rows JOIN dim_listing USING (listing_id)
