-- uses: fact_rows, rent_summary_by_property_location
SELECT *, full_date IN (SELECT full_date FROM fact_rows WHERE loaded_at >= '2025-01-01' OR hour(loaded_at) >= 12)
    AS refreshed
FROM rent_summary_by_property_location
