-- uses: formatted
SELECT level, country, contract_name, name, company, bonus, banking, status, bike_stands, count
FROM (
    SELECT 1 AS level, country, count(*) AS count
    FROM formatted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 2 AS level, country, company, count(*) AS count
    FROM formatted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 3 AS level, country, contract_name, company, count(*) AS count
    FROM formatted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 4 AS level, country, contract_name, name, company, count(*) AS count
    FROM formatted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 5 AS level, country, contract_name, name, company, bonus, count(*) AS count
    FROM formatted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 6 AS level, country, contract_name, name, company, bonus, banking, count(*) AS count
    FROM formatted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 7 AS level, country, contract_name, name, company, bonus, banking, status, count(*) AS count
    FROM formatted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 8 AS level, country, contract_name, name, company, bonus, banking, status, bike_stands, count(*) AS count
    FROM formatted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 9 AS level, country, contract_name, name, company, bonus, banking, bike_stands, count(*) AS count
    FROM formatted GROUP BY ALL
)
