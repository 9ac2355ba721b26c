-- uses: site_days
SELECT * FROM site_days
