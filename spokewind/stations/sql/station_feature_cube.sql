-- uses: readings
SELECT
    CAST(grouping(contract_name, bonus, banking, weekend) AS int) AS totalled,
    contract_name, bonus, banking, weekend,
    count(*) AS reading_count,
    avg(fill) AS mean_fill,
    avg(CAST(available_bikes = 0 AS int)) AS empty_share
FROM readings
GROUP BY CUBE (contract_name, bonus, banking, weekend)
HAVING count(*) > 0
