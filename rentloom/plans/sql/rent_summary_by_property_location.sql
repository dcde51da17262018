-- uses: fact_rows
SELECT
    full_date, year(full_date)::int AS year, month(full_date)::int AS month, quarter(full_date)::int AS quarter,
    postal_fsa, property_group, count(*) AS listing_count,
    mean(rent_avg) AS avg_rent, min(rent_avg) AS min_rent, max(rent_avg) AS max_rent,
    mean(beds_avg) AS avg_beds, mean(bath_avg) AS avg_baths, mean(size_avg) AS avg_size,
    mean(rent_per_bed) AS avg_rent_per_bed, mean(rent_per_sqft) AS avg_rent_per_sqft,
    count(size_avg) AS listings_with_size, count(rent_per_sqft) AS listings_with_rent_per_sqft,
    count(rent_min + rent_max) AS range_rent_count, count(*) - count(rent_min) AS upper_bound_only_count
FROM fact_rows
GROUP BY full_date, postal_fsa, property_group
