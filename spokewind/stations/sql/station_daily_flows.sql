-- uses: pairs
SELECT
    contract_name, number, "date",
    count(*) AS pair_count,
    CAST(sum(pickups) AS bigint) AS pickups,
    CAST(sum("returns") AS bigint) AS "returns",
    CAST(sum("returns") - sum(pickups) AS bigint) AS net_change
FROM pairs
GROUP BY ALL
