-- uses: fact_rows
SELECT rent_representative, beds_avg, rent_per_bed, count(*) AS row_count FROM fact_rows GROUP BY ALL
