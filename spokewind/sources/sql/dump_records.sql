-- uses: dump_objects
SELECT
    file_name, line_no,
    doc ->> '/_id/$oid' AS _id,
    doc ->> 'address' AS address,
    CASE WHEN json_type(doc, 'available_bike_stands') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'available_bike_stands' AS bigint) END AS available_bike_stands,
    CASE WHEN json_type(doc, 'available_bikes') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'available_bikes' AS bigint) END AS available_bikes,
    CASE WHEN json_type(doc, 'banking') = 'BOOLEAN' THEN (doc ->> 'banking') = 'true' END AS banking,
    CASE WHEN json_type(doc, 'bike_stands') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'bike_stands' AS bigint) END AS bike_stands,
    CASE WHEN json_type(doc, 'bonus') = 'BOOLEAN' THEN (doc ->> 'bonus') = 'true' END AS bonus,
    doc ->> 'collect_time' AS collect_time,
    doc ->> 'company' AS company,
    doc ->> 'contract_name' AS contract_name,
    doc ->> 'country' AS country,
    doc ->> '/last_update/$numberLong' AS last_update,
    doc ->> 'name' AS name,
    CASE WHEN json_type(doc, 'number') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'number' AS bigint) END AS number,
    CASE WHEN regexp_full_match(doc ->> '$.position.lat', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(doc ->> '$.position.lat' AS double) END AS lat,
    CASE WHEN regexp_full_match(doc ->> '$.position.lng', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(doc ->> '$.position.lng' AS double) END AS lng,
    doc ->> 'status' AS status
FROM dump_objects
