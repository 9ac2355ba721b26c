-- uses: formatted_records
SELECT * EXCLUDE (_id, lat, lng, last_update, collect_time) FROM formatted_records
