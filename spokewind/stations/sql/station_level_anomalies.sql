-- uses: readings
WITH centred AS (
    SELECT *, median(CAST(available_bikes AS double)) OVER alike AS usual_bikes
    FROM readings
    WINDOW alike AS (PARTITION BY contract_name, number, hour("timestamp"), weekend)
    QUALIFY count(*) OVER alike >= 8
)
SELECT
    oid, contract_name, number, "timestamp", available_bikes, usual_bikes,
    median(abs(available_bikes - usual_bikes))
        OVER (PARTITION BY contract_name, number, hour("timestamp"), weekend) AS spread
FROM centred
QUALIFY abs(available_bikes - usual_bikes) > 4 * greatest(spread, 1)
