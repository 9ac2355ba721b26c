-- uses: polls
SELECT *, available_bikes / bike_stands AS fill
FROM polls
WHERE status = 'OPEN' AND bike_stands > 0 AND available_bikes BETWEEN 0 AND bike_stands
