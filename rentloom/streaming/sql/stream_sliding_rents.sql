-- uses: flatten_listing_feed
SELECT
    first_day::timestamp AS window_start, (first_day + 7)::timestamp AS window_end, postal_fsa,
    count(*) AS message_count, count(rent) AS priced_count,
    avg(rent) AS avg_rent, min(rent) AS min_rent, max(rent) AS max_rent
FROM (
    SELECT *, modified_date::date - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day
    FROM flatten_listing_feed
    WHERE modified_date IS NOT NULL)
GROUP BY ALL
