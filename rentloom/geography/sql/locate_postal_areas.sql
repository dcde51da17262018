-- uses: dim_location, located_points
SELECT
    street, postal_code, longitude, latitude, postal_fsa, located_fsa,
    CASE
        WHEN longitude IS NULL OR latitude IS NULL THEN 'no_point'
        WHEN located_fsa IS NULL THEN 'outside'
        WHEN postal_fsa IS NULL THEN 'filled'
        ELSE if(postal_fsa = located_fsa, 'agrees', 'differs')
    END AS status
FROM dim_location LEFT JOIN located_points USING (longitude, latitude)
