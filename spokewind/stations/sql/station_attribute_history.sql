-- uses: polls
WITH marked AS (
    SELECT
        *,
        (name, banking, bonus, bike_stands, lat, lng) IS DISTINCT FROM
            lag((name, banking, bonus, bike_stands, lat, lng))
            OVER (PARTITION BY contract_name, number ORDER BY "timestamp", oid) AS opens
    FROM polls
    WHERE placed AND bike_stands > 0 AND name IS NOT NULL AND banking IS NOT NULL AND bonus IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY contract_name, number ORDER BY "timestamp", oid) AS run
    FROM marked
)
SELECT
    contract_name, number, CAST(run AS int) AS version, name, banking, bonus, bike_stands, lat, lng,
    min("timestamp") AS valid_from,
    lead(min("timestamp")) OVER (PARTITION BY contract_name, number ORDER BY run) AS valid_to,
    count(*) AS row_count
FROM numbered
GROUP BY contract_name, number, run, name, banking, bonus, bike_stands, lat, lng
