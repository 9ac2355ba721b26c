-- uses: formatted_records
SELECT 1 AS step, 'landed' AS output, count(*) AS row_count FROM dump_records
UNION ALL
SELECT 2, 'formatted', count(*) FROM formatted_records
UNION ALL
SELECT 3, 'count_1', count(*)
FROM (SELECT DISTINCT country FROM formatted_records)
UNION ALL
SELECT 3, 'count_2', count(*)
FROM (SELECT DISTINCT country, company FROM formatted_records)
UNION ALL
SELECT 3, 'count_3', count(*)
FROM (SELECT DISTINCT country, contract_name, company FROM formatted_records)
UNION ALL
SELECT 3, 'count_4', count(*)
FROM (SELECT DISTINCT country, contract_name, name, company FROM formatted_records)
UNION ALL
SELECT 3, 'count_5', count(*)
FROM (SELECT DISTINCT country, contract_name, name, company, bonus FROM formatted_records)
UNION ALL
SELECT 3, 'count_6', count(*)
FROM (SELECT DISTINCT country, contract_name, name, company, bonus, banking FROM formatted_records)
UNION ALL
SELECT 3, 'count_7', count(*)
FROM (SELECT DISTINCT country, contract_name, name, company, bonus, banking, status FROM formatted_records)
UNION ALL
SELECT 3, 'count_8', count(*)
FROM (SELECT DISTINCT country, contract_name, name, company, bonus, banking, status, bike_stands FROM formatted_records)
UNION ALL
SELECT 3, 'count_9', count(*)
FROM (SELECT DISTINCT country, contract_name, name, company, bonus, banking, bike_stands FROM formatted_records)
UNION ALL
SELECT 4, 'preview', least(count(*), 10) FROM dump_records
UNION ALL
SELECT 5, 'between_dates', count(*) FROM formatted_records
WHERE "date" BETWEEN '2016-08-24' AND '2016-08-30'
UNION ALL
SELECT 5, 'contract', count(*) FROM formatted_records WHERE contract_name = 'Paris'
UNION ALL
SELECT 6, 'contract_week', count(*) FROM formatted_records
WHERE contract_name = 'Paris' AND "date" BETWEEN '2016-08-24' AND '2016-08-30'
UNION ALL
SELECT 7, 'locations', count(*)
FROM (SELECT DISTINCT banking, bike_stands, bonus, contract_name, country, name, number, lat, lng FROM dump_records)
