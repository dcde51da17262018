-- Every node of the good pages, flattened.
-- uses: parsed_pages
SELECT
    crawl_id, page_no, (place - 1)::int AS edge_no,
    node ->> 'name' AS name, node ->> 'id' AS listing_id,
    node ->> '$.address.street' AS street, node ->> '$.address.postalCode' AS postal_code,
    (node ->> '$.location[0]')::double AS longitude, (node ->> '$.location[1]')::double AS latitude,
    (node ->> '$.rentRange[0]')::double AS rent_min, (node ->> '$.rentRange[1]')::double AS rent_max,
    (node ->> '$.bedsRange[0]')::double AS beds_min, (node ->> '$.bedsRange[1]')::double AS beds_max,
    (node ->> '$.bathsRange[0]')::double AS bath_min, (node ->> '$.bathsRange[1]')::double AS bath_max,
    (node ->> '$.sizeRange[0]')::double AS size_min, (node ->> '$.sizeRange[1]')::double AS size_max,
    node ->> 'created' AS created_date, node ->> 'modified' AS modified_date,
    node ->> 'highlightStatus' AS highlight_status, (node ->> 'imagesCount')::int AS images_count,
    node ->> 'type' AS property_type, (node ->> 'verified')::boolean AS verified
FROM (
    SELECT crawl_id, page_no, generate_subscripts(edges, 1) AS place, json_extract(unnest(edges), '$.node') AS node
    FROM (SELECT *, json_extract(result, '$.edges[*]') AS edges FROM parsed_pages))
