-- uses: station_distances
SELECT * FROM station_distances WHERE number < other_number AND distance_m <= 500
