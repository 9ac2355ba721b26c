-- uses: formatted
SELECT * FROM formatted
