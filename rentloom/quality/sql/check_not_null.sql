WITH counted AS (
    SELECT 'raw_listings' AS table_name, *
    FROM (
        SELECT [
            count(COLUMNS(*) IS NULL),
            count(if(COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::text LIKE '%nan'), 1, NULL)),
            count(if(trim(COLUMNS(*)::text, ' ') = '', 1, NULL))] AS "\0"
        FROM raw_listings)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'listing_extracts', *
    FROM (
        SELECT [
            count(COLUMNS(*) IS NULL),
            count(if(COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::text LIKE '%nan'), 1, NULL)),
            count(if(trim(COLUMNS(*)::text, ' ') = '', 1, NULL))] AS "\0"
        FROM listing_extracts)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*))))
SELECT
    table_name, column_name, counts[1] AS row_count, counts[2] AS null_count, counts[3] AS blank_count,
    column_name = 'listing_id' AS is_required, NOT is_required OR null_count = 0 AS passed
FROM counted
