-- Every raw row with its cleaned values, whether or not it is staged.
SELECT
    * REPLACE (
        nullif(trim(street, ' '), '') AS street,
        upper(replace(postal_code, ' ', '')) AS postal_code,
        nullif(lower(trim(highlight_status, ' ')), '') AS highlight_status,
        nullif(lower(trim(property_type, ' ')), '') AS property_type),
    trim(name, ' ') AS listing_name,
    coalesce(rent[1] > rent[2], false) AS invalid_rent_range,
    coalesce(beds[1] > beds[2], false) AS invalid_beds_range,
    coalesce(bath[1] > bath[2], false) AS invalid_bath_range,
    coalesce(size[1] > size[2], false) AS invalid_size_range
FROM (
    SELECT
        *,
        [nullif(x, 1) FOR x IN [rent_min, rent_max]] AS rent,
        [if(x < 0, NULL, x) FOR x IN [beds_min, beds_max]] AS beds,
        [if(x < 0, NULL, x) FOR x IN [bath_min, bath_max]] AS bath,
        [if(x <= 0, NULL, x) FOR x IN [size_min, size_max]] AS size
    FROM raw_listings)
