-- uses: dim_date
SELECT full_date, year, month, day, quarter FROM dim_date
