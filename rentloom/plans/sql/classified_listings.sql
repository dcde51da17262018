-- Staged rows with their postal area, property group and load date.
-- uses: stg_rental_listings
SELECT
    *,
    if(length(postal_code) < 3, NULL, postal_code[:3]) AS postal_fsa,
    coalesce(property_type, 'unknown') AS stored_type,
    coalesce(group_name, if(property_type IS NULL, 'unknown', 'other')) AS property_group,
    loaded_at::date AS full_date
FROM stg_rental_listings
LEFT JOIN (
    -- Each reporting group with the property types that belong to it.
    VALUES
        ('house', ['house', 'single_family_home', 'main_floor']),
        ('apartment', ['apartment']),
        ('condo', ['condo', 'condo_community']),
        ('townhouse', ['town_house', 'town_house_community']),
        ('multi_unit', ['duplex', 'triplex', 'fourplex', 'multi_unit']),
        ('room', ['room', 'shared_room'])
) AS mapping (group_name, members) ON list_contains(members, property_type)
