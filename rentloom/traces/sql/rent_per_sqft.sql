-- uses: fact_rows
SELECT rent_representative, size_avg, rent_per_sqft, count(*) AS row_count FROM fact_rows GROUP BY ALL
