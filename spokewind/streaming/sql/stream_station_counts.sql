-- uses: formatted
SELECT country, contract_name, name, company, bonus, banking, status, bike_stands, count(*) AS count
FROM formatted
GROUP BY ALL
