-- uses: file_days
SELECT * FROM file_days
