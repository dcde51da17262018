-- The postal area of every point that lies in one: those of listings, also with exchanged coordinates, and of stays.
-- uses: area_edges
WITH points AS (
    SELECT longitude AS x, latitude AS y FROM raw_listings
    UNION SELECT latitude, longitude FROM raw_listings
    UNION SELECT longitude, latitude FROM short_stay_listings),
inside AS (
    SELECT x, y, postal_fsa, city_id
    FROM points JOIN area_edges ON y BETWEEN least(y0, y1) AND greatest(y0, y1)
    GROUP BY ALL
    HAVING count(*) FILTER ((y0 > y) != (y1 > y) AND x < x0 + (x1 - x0) * (y - y0) / nullif(y1 - y0, 0)) % 2 = 1
        OR bool_or((x1 - x0) * (y - y0) = (y1 - y0) * (x - x0) AND x BETWEEN least(x0, x1) AND greatest(x0, x1)))
SELECT x AS longitude, y AS latitude, min(postal_fsa) AS located_fsa, arg_min(city_id, postal_fsa) AS city_id
FROM inside
GROUP BY ALL
