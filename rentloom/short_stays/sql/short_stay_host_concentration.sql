-- uses: short_stay_months
SELECT
    city_id, month_start, sum(homes)::bigint AS home_count, count(*) AS host_count,
    sum(if(homes >= 2, homes, 0))::bigint AS multi_host_homes,
    first(host_id ORDER BY homes DESC, host_id) AS top_host_id, max(homes) AS top_host_homes,
    sum(share * share) AS concentration
FROM (
    SELECT
        city_id, month_start, host_id, count(*) AS homes,
        count(*) / sum(count(*)) OVER (PARTITION BY city_id, month_start) AS share
    FROM short_stay_months
    WHERE is_entire_home AND city_id IS NOT NULL AND host_id IS NOT NULL
    GROUP BY city_id, month_start, host_id)
GROUP BY ALL
