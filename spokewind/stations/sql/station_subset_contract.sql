-- uses: formatted
SELECT * FROM formatted WHERE contract_name = 'Paris'
