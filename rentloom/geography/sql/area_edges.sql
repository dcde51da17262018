-- The edges of every postal area's outline.
SELECT
    postal_fsa, city_id, boundary[i].longitude AS x0, boundary[i].latitude AS y0,
    boundary[i + 1].longitude AS x1, boundary[i + 1].latitude AS y1
FROM (SELECT *, unnest(range(1, len(boundary))) AS i FROM postal_areas)
