-- uses: classified_listings
SELECT
    strftime(full_date, '%Y%m%d')::int AS date_key, full_date,
    year(full_date)::int AS year, month(full_date)::int AS month, day(full_date)::int AS day,
    quarter(full_date)::int AS quarter, monthname(full_date) AS month_name, dayname(full_date) AS day_of_week
FROM classified_listings
WHERE full_date IS NOT NULL
GROUP BY full_date
