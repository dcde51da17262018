-- uses: dim_property
SELECT * EXCLUDE (property_key) FROM dim_property
