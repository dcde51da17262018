-- uses: rent_summary_by_property_location
SELECT full_date, postal_fsa, property_group, avg_beds, avg_baths, avg_size, avg_rent_per_bed, avg_rent_per_sqft
FROM rent_summary_by_property_location
