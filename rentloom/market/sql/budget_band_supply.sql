-- uses: daily_listings
SELECT
    full_date, city_id, band_start::int AS band_start, count(*) AS listing_count,
    count(*) FILTER (rent >= band_start AND rent < band_end) AS centred_count
FROM daily_listings
JOIN (
    SELECT band_start, if(band_start = 10000, 'infinity'::double, band_start + 250) AS band_end
    FROM generate_series(0, 10000, 250) AS bands (band_start))
  ON coalesce(rent_max, rent_min) >= band_start AND coalesce(rent_min, rent_max) < band_end
GROUP BY ALL
