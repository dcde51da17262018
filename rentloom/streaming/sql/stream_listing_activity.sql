-- uses: flatten_listing_feed
WITH gaps AS (
    SELECT
        *,
        modified_date > lag(modified_date) OVER (PARTITION BY listing_id ORDER BY modified_date) + INTERVAL 720 HOUR
            AS starts
    FROM flatten_listing_feed
    WHERE modified_date IS NOT NULL)
SELECT
    listing_id, min(modified_date) AS first_modified, max(modified_date) AS last_modified, count(*) AS message_count,
    max(modified_date) + INTERVAL 720 HOUR < (SELECT max(modified_date) FROM gaps) AS is_quiet
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY listing_id ORDER BY modified_date) AS period FROM gaps)
GROUP BY listing_id, period
