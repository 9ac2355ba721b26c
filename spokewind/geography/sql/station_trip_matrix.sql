-- uses: fitted_trips
SELECT * FROM fitted_trips
