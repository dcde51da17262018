-- uses: daily_listings
WITH loads AS (
    SELECT city_id, full_date, list(rent) AS rents FROM daily_listings WHERE city_id IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT *, lag(full_date) OVER city AS previous_date, lag(rents) OVER city AS earlier
    FROM loads
    WINDOW city AS (PARTITION BY city_id ORDER BY full_date))
SELECT
    city_id, full_date, previous_date, len(rents) AS listing_count, len(earlier) AS previous_count,
    list_max([
        abs(len([r FOR r IN rents IF r <= x]) / len(rents) - len([r FOR r IN earlier IF r <= x]) / len(earlier))
        FOR x IN list_distinct(rents || earlier)]) AS ks_distance,
    list_avg(rents) / list_avg(earlier) AS mean_ratio
FROM pairs
WHERE previous_date IS NOT NULL
