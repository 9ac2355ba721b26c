-- uses: dump_objects
WITH members AS (
    SELECT file_name, line_no, member.key AS path, member.value, member.type
    FROM dump_objects, json_each(doc) AS member
),
paths AS (
    SELECT file_name, line_no, path, type FROM members
    UNION ALL
    SELECT file_name, line_no, members.path || '.' || child.key, child.type
    FROM members, json_each(members.value) AS child
    WHERE members.type = 'OBJECT'
)
SELECT
    file_name, path,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(DISTINCT line_no) AS record_count,
    file_records
FROM paths
JOIN (SELECT file_name, count(*) AS file_records FROM dump_objects GROUP BY ALL) USING (file_name)
GROUP BY ALL
