-- uses: dump_records
SELECT
    * REPLACE (
        company.replace('VÃ©loCitÃ©', 'VéloCité').replace('Le vÃ©lo', 'Le vélo')
            .replace('VÃ©lo''V', 'Vélo''V').replace('vÃ©lOstan''lib', 'vélOstan''lib')
            .replace('VÃ©lÃ´', 'Vélô').replace('GÃ¶teborg', 'Göteborg') AS company
    ),
    CASE WHEN regexp_full_match(collect_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
        AND collect_time NOT LIKE '0000%'
        THEN try_cast(collect_time AS timestamp) END AS "timestamp",
    CAST("timestamp" AS date) AS "date",
    CAST(isodow("timestamp") - 1 AS int) AS day_dig,
    dayname("timestamp") AS "day"
FROM dump_records
