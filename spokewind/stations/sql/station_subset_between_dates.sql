-- uses: formatted
SELECT * FROM formatted WHERE "date" > '2016-08-23' AND "date" < '2016-08-31'
