-- uses: pairs
WITH days AS (
    SELECT contract_name, "date", CAST(sum(pickups) AS bigint) AS pickups FROM pairs GROUP BY ALL
)
SELECT
    today.contract_name, today."date", today.pickups,
    count(*) AS window_days,
    avg(recent.pickups) AS mean_7_days,
    today.pickups / nullif(earlier.pickups, 0) AS week_ratio
FROM days AS today
JOIN days AS recent
    ON recent.contract_name = today.contract_name AND recent."date" BETWEEN today."date" - 6 AND today."date"
LEFT JOIN days AS earlier
    ON earlier.contract_name = today.contract_name AND earlier."date" = today."date" - 7
GROUP BY today.contract_name, today."date", today.pickups, earlier.pickups
