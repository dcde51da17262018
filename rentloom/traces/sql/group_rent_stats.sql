-- uses: rent_summary_by_property_location
SELECT full_date, postal_fsa, property_group, avg_rent, min_rent, max_rent FROM rent_summary_by_property_location
