-- uses: monthly_listings
SELECT
    month_start, zoom,
    least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::int AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::int AS tile_y,
    count(*) AS listing_count, avg(rent) AS avg_rent, avg(rent / size_avg) AS avg_rent_per_sqft
FROM (SELECT *, unnest([10, 13, 16]) AS zoom FROM monthly_listings WHERE longitude IS NOT NULL)
GROUP BY ALL
