-- uses: keyed_facts, dim_property
SELECT property_type, property_group, count(*) AS row_count, property_key
FROM keyed_facts JOIN dim_property USING (property_key)
GROUP BY ALL
