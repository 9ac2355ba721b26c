SELECT city AS contract_name, min(numer_sta) AS numer_sta
FROM weather_sites
GROUP BY city
