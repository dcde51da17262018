-- uses: rent_summary_by_property_location
SELECT full_date, postal_fsa, property_group, listing_count FROM rent_summary_by_property_location
