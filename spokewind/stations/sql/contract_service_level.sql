-- uses: poll_states
WITH spans AS (
    SELECT
        contract_name, state, "timestamp" AS since,
        least(
            lead("timestamp") OVER (PARTITION BY contract_name, number ORDER BY "timestamp", oid),
            "timestamp" + INTERVAL 90 MINUTE
        ) AS until
    FROM poll_states
),
shares AS (
    SELECT *, epoch_us(least(until, "date" + 1)) - epoch_us(greatest(since, "date")) AS held
    FROM (SELECT *, CAST(since AS date) + unnest([0, 1]) AS "date" FROM spans)
)
SELECT
    contract_name, "date",
    sum(held) / 1e6 AS observed_seconds,
    coalesce(sum(held) FILTER (state = 'closed'), 0) / 1e6 AS closed_seconds,
    coalesce(sum(held) FILTER (state = 'empty'), 0) / 1e6 AS empty_seconds,
    coalesce(sum(held) FILTER (state = 'full'), 0) / 1e6 AS full_seconds
FROM shares
WHERE held > 0
GROUP BY ALL
