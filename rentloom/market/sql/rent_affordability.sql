-- uses: monthly_listings
SELECT
    month_start, postal_fsa, count(*) AS listing_count, median(rent) AS median_rent,
    12 * median(rent) / any_value(income) AS rent_to_income,
    sum((40 * rent <= income)::int)::bigint AS affordable_count, avg((40 * rent <= income)::int) AS affordable_share
FROM monthly_listings
JOIN (SELECT postal_fsa, if(median_income > 0, median_income, NULL) AS income FROM postal_areas) USING (postal_fsa)
GROUP BY ALL
