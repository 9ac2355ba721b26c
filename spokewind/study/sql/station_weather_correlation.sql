-- uses: pairs, contract_sites, site_days
SELECT
    contract_name, number,
    count(*) AS day_count,
    CASE WHEN count(*) >= 3 AND stddev_pop(used) > 1e-10 AND stddev_pop(avg_temperature) > 1e-10
        THEN corr(used, avg_temperature) END AS temperature_corr,
    CASE WHEN count(*) >= 3 AND stddev_pop(used) > 1e-10 AND stddev_pop(avg_humidite) > 1e-10
        THEN corr(used, avg_humidite) END AS humidity_corr
FROM (SELECT contract_name, number, "date", avg(pickups) AS used FROM pairs GROUP BY ALL)
JOIN contract_sites USING (contract_name)
JOIN site_days USING (numer_sta, "date")
WHERE avg_temperature IS NOT NULL AND avg_humidite IS NOT NULL
GROUP BY contract_name, number
