-- uses: parsed_pages
WITH documents AS (
    SELECT *
    FROM (
        SELECT date_trunc('month', fetched_at)::date AS month_start,
            unnest(json_extract(result, '$.edges[*].node')) AS node
        FROM parsed_pages)
    WHERE json_type(node) = 'OBJECT'),
fields AS (
    SELECT month_start, unnest(json_keys(node)) AS field_name, lower(unnest(json_type(node, '$.*'))) AS kind
    FROM documents)
SELECT
    month_start, field_name,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END
        AS json_type,
    count(*) AS node_count, count(*) / any_value(total) AS node_share
FROM fields JOIN (SELECT month_start, count(*) AS total FROM documents GROUP BY ALL) USING (month_start)
GROUP BY ALL
