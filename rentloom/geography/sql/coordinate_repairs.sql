-- uses: locate_postal_areas, located_points
SELECT
    street, postal_code, typed.longitude, typed.latitude,
    repaired.longitude AS repaired_longitude, repaired.latitude AS repaired_latitude, repaired.located_fsa,
    postal_fsa IS NOT DISTINCT FROM repaired.located_fsa AS is_confirmed
FROM locate_postal_areas AS typed
JOIN located_points AS repaired ON repaired.longitude = typed.latitude AND repaired.latitude = typed.longitude
WHERE status = 'outside'
