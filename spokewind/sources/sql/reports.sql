-- uses: typed_reports
SELECT * FROM typed_reports WHERE numer_sta <> '' AND "timestamp" IS NOT NULL
