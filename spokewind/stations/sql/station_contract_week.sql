-- uses: formatted
SELECT * FROM formatted
WHERE contract_name = 'Paris' AND "date" > '2016-08-23' AND "date" < '2016-08-31'
