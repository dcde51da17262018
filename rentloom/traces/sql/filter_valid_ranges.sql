-- uses: stg_rental_listings
SELECT
    loaded_at,
    'invalid_' || ['rent', 'beds', 'bath', 'size'][
        list_position([invalid_rent_range, invalid_beds_range, invalid_bath_range, invalid_size_range], true)
    ] || '_range' AS reason,
    count(*) AS row_count
FROM stg_rental_listings
GROUP BY ALL
