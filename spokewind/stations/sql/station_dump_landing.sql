-- uses: dump_records
SELECT _id AS oid, * EXCLUDE (file_name, line_no, _id) FROM dump_records
