-- uses: formatted
SELECT * FROM formatted WHERE "date" = '2016-08-24'
