-- uses: daily_listings, market_spells
WITH sightings AS (
    SELECT spell.*, full_date, rent < lag(rent) OVER (PARTITION BY spell.listing_id, spell_no ORDER BY full_date) AS cuts
    FROM market_spells AS spell
    JOIN daily_listings AS daily ON daily.listing_id = spell.listing_id AND full_date BETWEEN first_date AND last_date),
observations AS (
    SELECT
        property_group, ((full_date - first_date) // 7)::int AS weeks_listed, full_date = last_date AS is_exit,
        coalesce(bool_or(cuts) OVER (PARTITION BY listing_id, spell_no ORDER BY full_date), false) AS is_cut
    FROM sightings
    QUALIFY full_date + 21 < max(full_date) OVER ()),
counts AS (
    SELECT
        property_group, weeks_listed,
        count(*) FILTER (is_cut) AS cut_count, count(*) FILTER (is_cut AND is_exit) AS cut_exits,
        count(*) FILTER (NOT is_cut) AS uncut_count, count(*) FILTER (NOT is_cut AND is_exit) AS uncut_exits,
        cut_exits * uncut_count / count(*) AS after_cuts, uncut_exits * cut_count / count(*) AS without_cuts
    FROM observations
    GROUP BY property_group, weeks_listed)
SELECT
    * EXCLUDE (after_cuts, without_cuts), after_cuts / nullif(without_cuts, 0) AS exit_ratio,
    sum(after_cuts) OVER whole_group / nullif(sum(without_cuts) OVER whole_group, 0) AS pooled_ratio
FROM counts
WINDOW whole_group AS (PARTITION BY property_group)
