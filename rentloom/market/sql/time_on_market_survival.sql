-- uses: market_spells
SELECT *, product(1 - ended_count / at_risk) OVER (PARTITION BY property_group ORDER BY days_on_market) AS survival
FROM (
    SELECT
        property_group, days_on_market,
        (sum(count(*)) OVER (PARTITION BY property_group ORDER BY days_on_market DESC))::bigint AS at_risk,
        count(*) FILTER (NOT is_open) AS ended_count, count(*) FILTER (is_open) AS censored_count
    FROM market_spells
    GROUP BY property_group, days_on_market)
