-- uses: short_stay_months, monthly_listings
SELECT
    month_start, postal_fsa, bedrooms, stay_count, listing_count, median_nightly_price, median_rent,
    median_rent / median_nightly_price AS breakeven_nights
FROM (
    SELECT month_start, postal_fsa, bedrooms, count(*) AS stay_count, median(nightly_price) AS median_nightly_price
    FROM short_stay_months
    WHERE is_entire_home AND nightly_price IS NOT NULL
    GROUP BY ALL)
JOIN (
    SELECT month_start, postal_fsa, bedrooms, count(*) AS listing_count, median(rent) AS median_rent
    FROM monthly_listings
    WHERE property_group != 'room'
    GROUP BY ALL) USING (month_start, postal_fsa, bedrooms)
