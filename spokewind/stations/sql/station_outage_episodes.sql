-- uses: poll_states
WITH marked AS (
    SELECT
        *,
        coalesce(
            state <> lag(state) OVER station OR "timestamp" > lag("timestamp") OVER station + INTERVAL 90 MINUTE,
            true
        ) AS opens
    FROM poll_states
    WINDOW station AS (PARTITION BY contract_name, number ORDER BY "timestamp", oid)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY contract_name, number ORDER BY "timestamp", oid) AS run
    FROM marked
    WHERE state <> 'ok'
)
SELECT
    contract_name, number, CAST(run AS int) AS episode, state,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS row_count
FROM numbered
GROUP BY ALL
