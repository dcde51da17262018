-- uses: latest_listings
WITH pairs AS (
    SELECT
        city_id, rent, unnest(['beds_avg', 'bath_avg', 'size_avg', 'images_count']) AS measure_name,
        unnest([beds_avg, bath_avg, size_avg, images_count]) AS value
    FROM latest_listings
    WHERE city_id IS NOT NULL),
ranked AS (
    SELECT
        *,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
        (rank() OVER by_rent + count(*) OVER by_rent) / 2 AS rent_rank
    FROM pairs
    WHERE value IS NOT NULL
    WINDOW by_value AS (PARTITION BY city_id, measure_name ORDER BY value),
           by_rent AS (PARTITION BY city_id, measure_name ORDER BY rent))
SELECT *
FROM (SELECT city_id, measure_name, count(value) AS pair_count FROM pairs GROUP BY ALL)
LEFT JOIN (
    SELECT city_id, measure_name, corr(value, rent) AS pearson, corr(value_rank, rent_rank) AS spearman
    FROM ranked
    GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT value) > 1 AND count(DISTINCT rent) > 1) USING (city_id, measure_name)
