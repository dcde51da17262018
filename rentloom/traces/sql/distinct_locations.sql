-- uses: dim_location
SELECT * EXCLUDE (location_key) FROM dim_location
