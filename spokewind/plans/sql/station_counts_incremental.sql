-- uses: formatted
SELECT "date", country, contract_name, company, count(*) AS count FROM formatted GROUP BY ALL
