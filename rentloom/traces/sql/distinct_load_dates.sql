-- uses: dim_date
SELECT full_date FROM dim_date
