-- uses: keyed_facts, dim_location
SELECT street, postal_code, longitude, latitude, count(*) AS row_count, location_key
FROM keyed_facts JOIN dim_location USING (location_key)
GROUP BY ALL
