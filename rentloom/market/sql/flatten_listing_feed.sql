WITH messages AS (
    SELECT DISTINCT ON (message_id)
        *,
        [x FOR x IN rent_range[:2] IF x != 1] AS rents,
        [x FOR x IN beds_range[:2] IF x >= 0] AS beds,
        upper(replace(address.postal_code, ' ', '')) AS code,
        [lower(trim(pet, ' ')) FOR pet IN coalesce(pet_options, [])] AS pets
    FROM listing_feed
    WHERE listing_id IS NOT NULL)
SELECT
    message_id, listing_id, modified_date,
    if(rents[1] <= rents[-1] AND list_avg(rents) > 0, list_avg(rents), NULL) AS rent,
    if(beds[1] <= beds[-1], least(floor(list_avg(beds)), 4), NULL)::int AS bedrooms,
    if(length(code) >= 3, code[:3], NULL) AS postal_fsa,
    address.neighbourhood.path AS neighbourhood,
    list_has_any(pets, ['cats']) AS allows_cats,
    list_has_any(pets, ['dogs', 'small_dogs']) AS allows_dogs,
    coalesce(len(parking.parking_types), 0) > 0 AS has_parking,
    if(building.year_built BETWEEN 1800 AND 2030, building.year_built, NULL) AS year_built,
    if(building.year_renovated BETWEEN 1800 AND 2030, building.year_renovated, NULL) AS year_renovated,
    row_number() OVER (PARTITION BY listing_id ORDER BY modified_date DESC NULLS LAST, message_id DESC) = 1 AS is_latest
FROM messages
