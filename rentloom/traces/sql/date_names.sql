-- uses: dim_date
SELECT full_date, month_name, day_of_week FROM dim_date
