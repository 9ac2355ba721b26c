-- uses: page_days
SELECT page_id, pos, numer_sta, "date", weather, tempMax, tempMin, precipitation FROM page_days
