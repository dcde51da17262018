-- uses: dim_date
SELECT full_date, date_key FROM dim_date
