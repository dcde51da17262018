-- uses: rent_summary_by_property_location
SELECT
    full_date, postal_fsa, property_group,
    listings_with_size, listings_with_rent_per_sqft, range_rent_count, upper_bound_only_count
FROM rent_summary_by_property_location
